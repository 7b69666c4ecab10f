"""Exact top-k search by inner product.

Vectors are processed in the order of descending length. A query keeps the score of its
k-th best vector so far; once the product of lengths, the Cauchy-Schwarz bound, is below
it, no later vector can enter. Vectors within that bound are first compared on the leading
components after a rotation by the singular vectors of the data, which gather most of the
length; the lengths of the remainders bound the rest. Only what passes is scored in full.

Queries and candidates meet in blocks. The longest vectors of the whole table give every query
a first threshold, and with it the length that a vector needs to enter. Queries that need about
the same length share a block, and only vectors of that length are sent there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemeter.sources.storage import shared_dir

SCALE = 64
LONGEST = 2048
FITTED_ROWS = 5000
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16_384
CHUNK = 1024
LEADING = 16
#: Queries fall into this many classes by the length that a vector needs.
CLASSES = 32


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``v`` (floor(scale * x) of every component) and its ``length``.

    Vectors that are null, or hold null, infinite or undefined components, are left out.
    Shorter vectors count as if followed by zeros."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("v"))
    return vectors.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query, vector, score) rows: each query's k best, ties to the smaller vector."""
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept], score[kept]


def first_thresholds(queries: np.ndarray, query_ids: np.ndarray, longest: np.ndarray, longest_ids: np.ndarray, k: int) -> np.ndarray:
    """The score of each query's k-th best among the ``longest`` vectors, its own left out."""
    scores = np.where(longest_ids[None] == query_ids[:, None], -np.inf, queries @ longest.T)
    return np.partition(scores, -k, 1)[:, -k] if len(longest) >= k else np.full(len(queries), -np.inf)


def needed_length(queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """The length below which no vector's score reaches ``floor``; 0 if any may."""
    reach = np.sqrt((queries * queries).sum(1))
    return np.where((floor > 0) & (reach > 0), floor / np.maximum(reach, 1e-300) * (1 - 1e-9), 0.0)


def search_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector id, score) of each query's k best among ``vectors``, left out
    those below its ``floor``."""
    floor = floor.copy()
    length = np.sqrt((vectors * vectors).sum(1))
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    reach = np.sqrt((queries * queries).sum(1))
    turned, turned_queries = vectors @ rotation, queries @ rotation
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(1))
    rest_queries = np.sqrt((turned_queries[:, LEADING:] ** 2).sum(1))
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for at in range(0, len(vectors), CHUNK):
        part = slice(at, at + CHUNK)
        slack = 1e-9 * (1 + reach * length[at])
        live = np.flatnonzero(reach * length[at] + slack >= floor)
        if not len(live):
            break
        bound = turned_queries[live, :LEADING] @ turned[part, :LEADING].T + rest_queries[live, None] * rest[None, part]
        query, vector = np.nonzero(bound + slack[live, None] >= floor[live, None])
        query, vector = live[query], vector + at
        score = np.empty(len(query))
        for i in range(0, len(query), 1 << 16):
            one = slice(i, i + (1 << 16))
            score[one] = np.einsum("ij,ij->i", queries[query[one]], vectors[vector[one]])
        good = (score >= floor[query]) & (ids[vector] != query_ids[query])
        found = list(_best(*(np.concatenate([a, b[good]]) for a, b in zip(found, (query, ids[vector], score), strict=True)), k))
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        floor[full] = np.maximum(floor[full], found[2][last])
    return found[0], found[1], found[2]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best other vectors of each
    row for which ``is_query`` holds; all others if there are fewer.

    ``vectors`` come from ``scaled_vectors``. Scores are exact below 2**53. Vectors under
    the query's own id are no candidates. The rotation is fitted on ``FITTED_ROWS`` rows;
    it changes the speed, never the result."""
    shared_dir(vectors.sparkSession)
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    even = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    vectors = vectors.withColumn("v", even).withColumn("query", is_query).checkpoint()
    shards = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    top = vectors.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "v").toArrow()
    longest, longest_ids = _matrix(top, width), top.column("vec_id").to_numpy()
    sample = _matrix(vectors.limit(FITTED_ROWS).select("v").toArrow(), width)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()

    def with_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (pa.table(batch.slice(i, QUERY_BLOCK)) for i in range(0, batch.num_rows, QUERY_BLOCK)):
                queries = _matrix(rows, width)
                floor = first_thresholds(queries, rows.column("vec_id").to_numpy(), longest, longest_ids, k)
                rows = rows.append_column("floor", pa.array(floor)).append_column("need", pa.array(needed_length(queries, floor)))
                yield from rows.to_batches()

    def search(key: tuple, queries: pa.Table, others: pa.Table) -> pa.Table:
        query_ids = queries.column("vec_id").to_numpy()
        if not len(query_ids) or not others.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        floor = queries.column("floor").to_numpy()
        query, vector, score = search_block(_matrix(queries, width), query_ids, floor, _matrix(others, width), others.column("vec_id").to_numpy(), rotation, k)
        return pa.table({"query_id": query_ids[query], "vec_id": vector, "score": score.astype(np.int64)})

    asking = vectors.where("query").dropDuplicates(["vec_id"]).select("vec_id", "v")
    asking = asking.mapInArrow(with_floor, "vec_id long, v array<double>, floor double, need double").checkpoint()
    edges = sorted(set(asking.approxQuantile("need", [i / CLASSES for i in range(1, CLASSES)], 0.005)))
    asking = asking.withColumn("class", sum((F.when(F.col("need") > e, 1).otherwise(0) for e in edges), F.lit(0)))
    classes = asking.groupBy("class").agg(F.count("*").alias("n"), F.min("need").alias("need")).orderBy("class").collect()
    blocks, start, reached = 0, F.lit(0), F.lit(0)
    for c in classes:
        own = -(-c.n // QUERY_BLOCK)
        start = F.when(F.col("class") == c["class"], blocks + F.pmod(F.xxhash64("vec_id"), F.lit(own))).otherwise(start)
        reached = reached + F.when(F.col("length") >= c.need, own).otherwise(0)
        blocks += own
    asking = asking.withColumn("block", start.cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    given = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "length"), F.lit(shards)).cast("int")).withColumn("reached", reached)
    given = given.where("reached > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("reached") - 1)))
    asking, given = asking.select("block", "shard", "vec_id", "v", "floor"), given.select("block", "shard", "vec_id", "v")
    found = asking.groupBy("block", "shard").cogroup(given.groupBy("block", "shard")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    return rows.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best inner products of every vector whose id is divisible by ``every``."""
    return top_inner_products(scaled_vectors(embeddings), F.col("vec_id") % every == 0, k)
