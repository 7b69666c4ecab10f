"""Shards of equal row counts that keep equal texts together.

Balanced label propagation: documents with the same text are neighbours. Every document
starts on a shard, all shards being equally full. In each round, joins find for every group
of neighbours the shard with most of them, the others ask to move there, and quotas per
pair of shards admit only as many as there is room for: a shard may fill up with linked
documents a little beyond its even share of all rows, or shards swap. Ties between shards are
broken by a hash, so that there are wishes both ways. Rounds go on while they move more than
a small part of the linked documents. What a shard then has beyond its
share goes to others, text by text, and documents without neighbours fill every shard.

Neighbours on one shard are alike, so the rounds work on counts per (text, shard): at most
``shards`` rows for a text, however many copies it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routemeter.llm.numbering import number_rows, running_sum
from routemeter.llm.written import written
from routemeter.sources.storage import shared_dir

SHARDS = 16
#: Part of its share by which a shard may be too full between rounds.
SLACK = 0.01
#: A round that moves a smaller part of the linked documents than this hardly helps.
LEAST_MOVED = 0.005


def _quotas(asked: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may go from one shard to another: swaps, then what has room."""
    quota = {(a, b): min(n, asked.get((b, a), 0)) for (a, b), n in asked.items()}
    more = True
    while more:  # who leaves makes room for others
        more = 0
        for (a, b), n in sorted(asked.items(), key=lambda x: -x[1]):
            extra = max(0, min(n - quota[a, b], room[b]))
            quota[a, b] += extra
            room[b] -= extra
            room[a] += extra
            more += extra
    return {k: n for k, n in quota.items() if n}


def _loads(counts: DataFrame) -> dict[int, int]:
    return {r.shard: r.n for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}


def _moved(counts: DataFrame, moves: DataFrame) -> DataFrame:
    """``counts`` after ``moves`` (text_id, shard, goal, moved)."""
    changes = counts.union(moves.select("text_id", "shard", -F.col("moved"))).union(moves.select("text_id", "goal", "moved"))
    return changes.groupBy("text_id", "shard").agg(F.sum("n").alias("n")).where("n > 0").transform(written)


def _propagate(counts: DataFrame, share: list[int]) -> DataFrame:
    """``counts`` (text_id, shard, n) after all rounds. A round prefers shards with room,
    unless the last one hardly moved any; when neither kind does, the rounds end."""
    spark, shards, turn, idle = counts.sparkSession, len(share), 0, 0
    linked = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    while idle < 2:
        load = _loads(counts)
        room = [max(0, n + int(SLACK * n) - load.get(s, 0)) for s, n in enumerate(share)]
        free = F.col("shard").isin([s for s in range(shards) if room[s]]) if not idle else F.lit(True)
        best = F.max(F.struct(free.alias("free"), "n", F.xxhash64("text_id", "shard", F.lit(turn)).alias("chance"), "shard")).over(Window.partitionBy("text_id"))
        wishes = counts.withColumn("_best", best).where("shard != _best.shard and n <= _best.n").select("text_id", "shard", F.col("_best.shard").alias("goal"), "n")
        asked = {(r.shard, r.goal): r.n for r in wishes.groupBy("shard", "goal").agg(F.sum("n").alias("n")).collect()}
        quota = _quotas(asked, room)
        turn, idle = turn + 1, 0 if sum(quota.values()) > LEAST_MOVED * linked else idle + 1
        if quota:
            admitted = spark.createDataFrame([(a, b, n) for (a, b), n in quota.items()], "shard int, goal int, quota long")
            queued = running_sum(wishes.join(F.broadcast(admitted), ["shard", "goal"]), ["shard", "goal"], ["text_id"], F.col("n"), "before")
            counts = _moved(counts, queued.withColumn("moved", F.least("n", F.col("quota") - F.col("before"))).where("moved > 0"))
    return counts


def _even_out(counts: DataFrame, share: list[int]) -> DataFrame:
    """``counts`` without shards beyond their share: the first texts of each such shard, as
    many as are too many, move to those with room. Only texts at the ends are split."""
    load = _loads(counts)
    room = {s: n - load.get(s, 0) for s, n in enumerate(share)}
    spans, goals = [], [[s, n] for s, n in room.items() if n > 0]
    for shard, over in ((s, -n) for s, n in room.items() if n < 0):
        at = 0
        while at < over:
            step = min(over - at, goals[-1][1])
            spans.append((shard, goals[-1][0], at, at + step))
            at += step
            goals[-1][1] -= step
            if not goals[-1][1]:
                goals.pop()
    if not spans:
        return counts
    table = F.broadcast(counts.sparkSession.createDataFrame(spans, "shard int, goal int, first long, end long"))
    full = counts.where(F.col("shard").isin([s for s, n in room.items() if n < 0]))
    queued = running_sum(full, ["shard"], ["text_id"], F.col("n"), "before").join(table, "shard")
    return _moved(counts, queued.withColumn("moved", F.least(F.expr("before + n"), "end") - F.greatest("before", "first")).where("moved > 0"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``text_id`` and ``shard`` of every document.

    Row counts of shards differ by at most one. A missing text counts as empty, with size
    1. Repeated rows are neighbours like any equal texts, and are placed one by one."""
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    nodes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_id"))
    nodes = number_rows(nodes, [], ["doc_id", "text_id"], "_start").withColumn("shard", (F.col("_start") % shards).cast("int")).drop("_start").checkpoint()
    total = nodes.count()
    share = [total // shards + (s < total % shards) for s in range(shards)]
    counts = nodes.groupBy("text_id", "shard").agg(F.count("*").alias("n"))
    counts = counts.withColumn("_all", F.sum("n").over(Window.partitionBy("text_id"))).where("_all > 1").drop("_all").checkpoint()
    counts = _even_out(_propagate(counts, share), share)
    load = _loads(counts)
    rest = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(share[s] - load.get(s, 0)).cast("long").alias("n")) for s in range(shards)])
    places = counts.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("places"))
    pooled = nodes.drop("shard").join(places, "text_id", "left")
    pooled = pooled.withColumn("pool", F.when(F.col("places").isNotNull(), F.col("text_id")).otherwise("")).withColumn("places", F.coalesce("places", rest))
    ranked = number_rows(pooled, ["pool"], ["doc_id", "text_id"], "_rank")
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("shard"))

    def place(so_far, here):
        seen = so_far["seen"] + here["n"]
        return F.struct(seen.alias("seen"), F.coalesce(so_far["shard"], F.when(F.col("_rank") < seen, here["shard"])).alias("shard"))

    return ranked.withColumn("shard", F.aggregate("places", start, place)["shard"]).select("doc_id", "size", "text_crc32", "text_id", "shard")


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard, and its gapless slot there."""
    slots = number_rows(balanced_shards(docs, shards).checkpoint(), ["shard"], ["doc_id", "text_id"], "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
