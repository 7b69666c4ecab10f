"""Ranked lexical search: the best documents for every query text, scored term by term.

Documents are dealt over tasks. A task takes its documents in chunks and turns each chunk
into postings, one list per query term. A query's terms are processed rarest first, and a
document gets an accumulator when one of its terms is met. Once the most that the remaining
terms can add is below the k-th best partial score, no document without an accumulator can
enter the result any more: no new ones are made, and only those that exist are updated to
their exact scores. The k-th best score of earlier chunks carries over to later ones.

Queries come in blocks of bounded size, and each block passes over the documents once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from routemeter.llm.batches import small_batches
from routemeter.sources.storage import new_folder

K = 50
#: Terms of all queries in a block, which every task holds.
BLOCK_TERMS = 200_000
#: Documents that are scored together.
CHUNK = 1 << 14
#: A query's results are first cut to the best in so many parts.
PARTS = 64
#: Digits, a-z and everything beyond ASCII make words; A-Z turn into a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

Query = tuple[object, list[bytes]]


def terms(text: str | None) -> list[bytes]:
    """A text's words in lower case, as UTF-8; accented capitals stay as they are."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def query_blocks(queries: DataFrame, most: int = BLOCK_TERMS) -> Iterator[list[Query]]:
    """(``item_id``, distinct terms) in blocks of about ``most`` terms. Rows that share an
    id are one query."""
    rows = queries.select("item_id", "text").orderBy("item_id").toLocalIterator()
    block, held = [], 0
    for item, same in groupby(rows, key=lambda r: r.item_id):
        wanted = sorted({t for r in same for t in terms(r.text)})
        if block and held + len(wanted) > most:
            yield block
            block, held = [], 0
        block.append((item, wanted))
        held += len(wanted)
    if block:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all its terms), and the ``terms`` it shares with the queries, by
    their ``numbers``, with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            size, found, often = [], [], []
            for text in batch.column("text"):
                seen = Counter(terms(text.as_py()))
                shared = seen.keys() & numbers.keys()
                size.append(seen.total())
                found.append([numbers[t] for t in shared])
                often.append([seen[t] for t in shared])
            arrays = [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "terms", "counts"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


class Postings:
    """One chunk of documents, by term: the documents that hold it, and what it adds to
    their scores."""

    def __init__(self, rows: pa.Table, weights: np.ndarray):
        found, often = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
        term, tf = found.flatten().to_numpy(), often.flatten().to_numpy()
        damping = rows.column("damping").to_numpy()[doc]
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damping))
        order = np.argsort(term, kind="stable")
        self.size, self.doc, self.gain = len(found), doc[order], gain[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.array([self.gain[a:b].max(initial=0) for a, b in zip(self.first, self.first[1:])], np.int64)

    def best(self, wanted: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The documents that may be among the ``k`` best for the ``wanted`` terms, their
        exact scores, and the k-th best score known now. ``floor`` is the one known before."""
        score = np.zeros(self.size, np.int64)
        bounds = self.most[wanted]
        rest, growing = int(bounds.sum()), True
        reached = 0

        def kth() -> int:
            return max(floor, int(np.partition(score, -k)[-k])) if self.size >= k else floor

        for term, bound in zip(wanted, bounds.tolist()):
            if growing and rest < max(floor, reached):
                growing = rest >= kth()
            docs, gain = (x[self.first[term] : self.first[term + 1]] for x in (self.doc, self.gain))
            if not growing:
                held = score[docs] > 0
                docs, gain = docs[held], gain[held]
            score[docs] += gain
            rest, reached = rest - bound, reached + bound
        floor = kth()
        docs = np.flatnonzero(score >= max(floor, 1))
        return docs, score[docs], floor


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in small_batches(batches, rows):
        if n + batch.num_rows > rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
        held.append(batch)
        n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _search(counts: DataFrame, block: list[Query], numbers: dict[bytes, int], schema: StructType, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: every task's best documents for each query."""
    filled, words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(numbers), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = [np.array(sorted((numbers[t] for t in wanted), key=lambda t: (df[t], t)), np.int64) for _, wanted in block]
    items = pa.array([item for item, _ in block], to_arrow_schema(schema).field("item_id").type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [0] * len(queries)
        for rows in _chunks(batches, CHUNK):
            postings = Postings(rows, weights)
            place = np.empty(len(rows), np.int64)
            place[pc.sort_indices(rows.column("doc_id")).to_numpy()] = np.arange(len(rows))
            item, doc, score = [], [], []
            for i, wanted in enumerate(queries):
                docs, scores, floors[i] = postings.best(wanted, k, floors[i])
                best = np.lexsort((place[docs], -scores))[:k]
                item.append(np.full(len(best), i))
                doc.append(docs[best])
                score.append(scores[best])
            ids = rows.column("doc_id").combine_chunks().take(pa.array(np.concatenate(doc)))
            yield pa.RecordBatch.from_arrays([items.take(pa.array(np.concatenate(item))), ids, pa.array(np.concatenate(score))], ["item_id", "doc_id", "score"])

    damping = F.expr(f"50 + (cast(n as decimal(20, 0)) * {50 * filled}BD) div {max(words, 1)}BD").alias("damping")
    found = counts.where("size(terms) > 0").select("doc_id", "terms", "counts", damping)
    return found.mapInArrow(search, schema)


def _ranked(found: DataFrame, by: list[Column], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item_id", *by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = K, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents
    for every query (``item_id``, ``text``); all that share a weighty term if there are fewer.

    Scores are whole numbers: a term's weight falls with the number of documents that hold
    it, and its part of the score grows with its number in the document, damped by the
    document's length. Equal scores go by ``doc_id``, missing ids last. A query or document
    without words finds nothing. Repeated documents are ranked one by one."""
    spark = docs.sparkSession
    folder = new_folder(spark, "ranked")
    schema = StructType([queries.schema["item_id"], docs.schema["doc_id"], StructField("score", LongType())])
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for blocks, block in enumerate(query_blocks(queries, block_terms), 1):
        numbers = {t: i for i, t in enumerate(sorted({t for _, wanted in block for t in wanted}))}
        term_counts(docs, numbers).write.parquet(f"{folder}/counts-{blocks}")
        counts = spark.read.parquet(f"{folder}/counts-{blocks}")
        _search(counts, block, numbers, schema, k).write.mode("append").parquet(f"{folder}/found")
    found = spark.read.schema(schema).parquet(f"{folder}/found")
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(PARTS))
    return _ranked(_ranked(found, [part], k), [], k).select("item_id", "rank", "doc_id", "score")
