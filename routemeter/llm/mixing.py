"""One training stream from several sources, in target proportions at every point.

Pfair scheduling: a source's documents form blocks of equal size, and its target weight w
gives its block i the window from floor(i / w) to ceil((i + 1) / w). In each slot of the
stream, earliest-deadline-first takes a block whose window has opened. So, as long as all
sources have blocks, each source's part of the stream stays within one block of its weight.

With whole numbers of blocks in a period of slots, the schedule repeats: it is worked out
for one period, and the slot of any block follows from its number alone. When a source
ends, its slots fall out and the others go on in their proportions to each other. Every
document comes exactly once."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemeter.llm.numbering import PARTS, number_rows, running_sum
from routemeter.sources.storage import shared_dir

PERIOD = 1000
BLOCK_BYTES = 1 << 16
TEMPER = 0.5
#: Documents in one partition of the ordered stream.
PARTITION_ROWS = 10_000
#: Larger schedules, of over 100,000 sources, are joined without a broadcast.
BROADCAST_ROWS = 1_000_000


def block_quotas(weights: dict, period: int = PERIOD) -> dict:
    """Blocks of each source in a period: in proportion to its weight, one at least."""
    period = max(period, 10 * len(weights))
    total, spare = sum(weights.values()), period - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    quota = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))[: period - sum(quota.values())]:
        quota[s] += 1
    return quota


def pfair_period(quotas: dict) -> list[tuple[object, int]]:
    """The (source, block) of every slot of one period."""
    period = sum(quotas.values())
    waiting = [(0, i, s, 0) for i, s in enumerate(quotas)]
    ready: list[tuple[int, int, object, int]] = []
    slots = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // quotas[source]), i, source, block))
        _, i, source, block = heapq.heappop(ready)
        slots.append((source, block))
        if block + 1 < quotas[source]:
            heapq.heappush(waiting, (max(now + 1, (block + 1) * period // quotas[source]), i, source, block + 1))
    return slots


def tempered_weights(docs: DataFrame, temper: float = TEMPER) -> dict:
    """Target weights between a source's part of the bytes (1) and equal parts (0)."""
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size")
    rows = docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text").groupBy("source").agg(size).collect()
    return {r.source: r.size**temper for r in sorted(rows, key=lambda r: r.source)}


def _small_table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """A table to join with; broadcast up to ``BROADCAST_ROWS`` rows."""
    table = pa.table(columns)
    rows = spark.createDataFrame(table)
    return F.broadcast(rows) if table.num_rows <= BROADCAST_ROWS else rows


def mix_sources(docs: DataFrame, weights: dict | None = None, block_bytes: int = BLOCK_BYTES, period: int = PERIOD) -> DataFrame:
    """``doc_id``, ``source``, ``text_hash``, ``block``, ``release``, ``deadline``, ``slot``
    and gapless ``position`` in the stream of every document.

    Documents of a source come in random order. One begins in the block that its first byte
    falls into; a document longer than a block pays with the blocks it covers. Rows without
    a source are a source of their own, named by the empty string. ``weights`` must name
    every source; one row per source and slot of a period passes the driver."""
    shared_dir(docs.sparkSession)
    weights = tempered_weights(docs) if weights is None else weights
    if not weights:
        return docs.select("doc_id", F.col("source").cast("string"), F.xxhash64("text").alias("text_hash"), *[F.lit(0).cast("long").alias(c) for c in ("block", "release", "deadline", "slot", "position")])
    quotas = block_quotas(weights, period)
    length = sum(quotas.values())
    sources, turns = zip(*pfair_period(quotas), strict=True)
    schedule = _small_table(docs.sparkSession, source=pa.array(sources, pa.string()), turn=pa.array(turns, pa.int64()), place=pa.array(range(length), pa.int64()))
    shares = _small_table(docs.sparkSession, source=pa.array(quotas, pa.string()), quota=pa.array(quotas.values(), pa.int64()))
    slim = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.xxhash64("text").alias("text_hash"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"))
    shuffled = running_sum(slim.withColumn("_chance", F.xxhash64("doc_id", "text_hash")), ["source"], ["_chance", "doc_id", "text_hash"], F.col("size"), "start")
    blocks = shuffled.join(shares, "source").withColumn("block", F.expr(f"start div {block_bytes}")).withColumn("turn", F.col("block") % F.col("quota"))
    placed = blocks.join(schedule, ["source", "turn"]).withColumn("slot", F.expr("block div quota") * length + F.col("place")).checkpoint()
    last = placed.agg(F.max("slot")).first()[0] or 0
    ordered = number_rows(placed, [], ["slot", "start", "doc_id", "text_hash"], "position", part=F.expr(f"slot * {8 * PARTS} div {last + 1}"))
    release, deadline = F.expr(f"block * {length} div quota"), F.expr(f"((block + 1) * {length} + quota - 1) div quota")
    return ordered.select("doc_id", "source", "text_hash", "block", release.alias("release"), deadline.alias("deadline"), "slot", "position")


def in_stream_order(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """All ``docs`` with their columns, written in the order of the mixed stream.

    Repeated rows take the positions of their copies in any order. Positions have no gaps,
    so a row's partition follows from its own."""
    places = mix_sources(docs, weights).groupBy("doc_id", "text_hash").agg(F.min("position").alias("position"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    placed = rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    parts = -(-docs.count() // PARTITION_ROWS) or 1
    dealt = placed.repartitionById(parts, F.expr(f"cast(position div {PARTITION_ROWS} as int)"))
    return dealt.sortWithinPartitions("position").select("row.*")


def document_order(docs: DataFrame) -> DataFrame:
    """The place of every document in a stream mixed to tempered weights."""
    return mix_sources(docs).drop("text_hash")
