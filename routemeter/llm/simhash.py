"""Near duplicates by SimHash fingerprints, found through Golay-code keys.

A fingerprint has a bit set if over half of the text's shingle hashes have it. Two
fingerprints link if they differ in at most two bits. To find them without comparing all:

* The 64 bits fall into segments of 23, 23 and 18 bits. Of two linked fingerprints, at
  least one segment is equal, and any other differs in at most two bits.
* The perfect binary Golay code decodes any 23 bits with up to three errors. A segment's
  keys are the codewords that it, or it with one bit flipped, decodes to: one or six. Two
  segments at most two bits apart share such a key.
* So equal segment plus Golay key of the next one is a key that linked fingerprints share.

A key with two fingerprints needs one comparison. The fingerprints of fuller keys are
linked through the values one flipped bit away from them: two that share such a value are
at most two bits apart, two that don't are further, and no value has more than 65. So
neither a large group of copies nor a crowded key is ever expanded into pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routemeter.llm.batches import small_batches
from routemeter.llm.components import connected_components
from routemeter.sources.storage import shared_dir

SHINGLE_WORDS = 3
#: The segments' lowest bits and widths.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> bytes:
    """The eight bytes of a text's fingerprint, most significant first; zero if no word.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer than
    ``words`` words is one shingle. Shingles are hashed with XXH64 and seed 42."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return bytes(8)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), 0, np.uint8).sum(0, dtype=np.int64)
    return np.packbits(2 * counts > len(bits)).tobytes()


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the hash of the ``text`` and its ``bits`` (a signed long) of every row."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = b"".join(fingerprint(x.as_py(), words) for x in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["doc_id", "text_hash", "bits"])

    slim = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return slim.mapInArrow(marked, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, text_hash long, bits long")


def _remainder(value: np.ndarray) -> np.ndarray:
    """Of polynomials over two elements, by the generator: the syndrome."""
    for bit in range(22, 10, -1):
        value = np.where(value >> bit & 1, value ^ GENERATOR << (bit - 11), value)
    return value


@cache
def _patterns() -> np.ndarray:
    """For each syndrome, the error patterns that lead to the codewords of its keys: one of
    weight up to two (repeated), or one of three and the five of weight four."""
    table = np.zeros((2048, 6), np.int64)
    for weight in range(4):
        errors = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)], np.int64)
        table[_remainder(errors)] = errors[:, None]
    errors = np.array([sum(1 << i for i in c) for c in combinations(range(23), 4)], np.int64)
    syndrome = _remainder(errors)
    order = np.argsort(syndrome, kind="stable")
    table[syndrome[order], 1 + np.arange(len(order)) % 5] = errors[order]
    return table


def golay_keys(segment: np.ndarray) -> np.ndarray:
    """Six 12-bit codeword numbers (some repeated) of each 23-bit segment."""
    return (segment[:, None] ^ _patterns()[_remainder(segment)]) >> 11


def candidate_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all fingerprints, and the index of the fingerprint of each."""
    unsigned, keys = bits.view(np.uint64), []
    parts = [(unsigned >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    for i, exact in enumerate(parts):
        keys.append((i << 40 | exact << 12)[:, None] | golay_keys(parts[(i + 1) % 3]))
    table = np.sort(np.concatenate(keys, 1), 1)
    fresh = np.concatenate([np.ones((len(table), 1), bool), table[:, 1:] != table[:, :-1]], 1)
    return table[fresh], np.nonzero(fresh)[0]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.ascontiguousarray(batch.column("bits").to_numpy())
        keys, index = candidate_keys(bits)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[index])], ["key", "bits"])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct ``bits`` at most two bits apart."""
    keyed = prints.mapInArrow(_keyed, "key long, bits long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1").checkpoint()
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b")
    crowded = keyed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64) * (i == 63)) for i in range(64)])
    near = crowded.select("bits", F.explode(F.transform(flips, lambda x: F.col("bits").bitwiseXOR(x))).alias("value"))
    met = near.groupBy("value").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    return pairs.union(met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits``, ``component_id`` and ``root`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included (missing ids count only where a group has no other). Empty and missing texts
    have fingerprint zero and link to each other like any. ``root`` is the smallest
    fingerprint of the group, and tells groups apart even where ids are used twice."""
    shared_dir(docs.sparkSession)
    marked = with_fingerprints(docs, words).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(linked_fingerprints(prints.select("bits")))
    rooted = prints.join(roots, prints.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.select("bits", "root").join(named, "root"), "bits").select("doc_id", "text_hash", "bits", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of repeated rows, and of texts under one id, one stays. A group in which no document
    has an id keeps one as well."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    chosen = near_duplicate_groups(docs, words).groupBy("root").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    kept = rows.join(chosen, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    copy = Window.partitionBy("doc_id", "hash").orderBy("hash")
    return kept.withColumn("copy", F.row_number().over(copy)).where("copy = 1").select("row.*")


def document_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
