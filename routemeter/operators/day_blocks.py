"""Blocks of 1, 2, 4, … days, from which any period is made up of few.

Block b of level l holds the days b * 2 ** l to (b + 1) * 2 ** l - 1, counted from 1970."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKS = "array<struct<level: int, block: int>>"


def in_blocks(daily: DataFrame, top: int) -> DataFrame:
    """Every row once for each ``level`` up to ``top``, with the ``block`` of its ``visit_day``."""
    levels = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level"))
    return levels.withColumn("block", F.expr("shiftright(unix_date(visit_day), level)"))


def covering_blocks(start: Column, end: Column, top: int) -> Column:
    """The fewest blocks that make up the days from ``start`` up to but not including ``end``,
    of at most 2 ** ``top`` days each.

    From small to large: a block that starts, or ends, the days left and is no half of a
    larger one among them is taken; the rest goes on in blocks of twice the size."""

    def larger(left: Column, level: Column) -> Column:
        first, end = left["first"], left["end"]
        some = first < end
        odd_first, odd_end = first.bitwiseAND(1), end.bitwiseAND(1)
        taken = F.array(
            F.when(some & (odd_first == 1), F.struct(level.alias("level"), first.alias("block"))),
            F.when(some & (odd_end == 1), F.struct(level.alias("level"), (end - 1).alias("block"))),
        )
        return F.struct(
            F.shiftright(first + odd_first, 1).alias("first"),
            F.shiftright(end - odd_end, 1).alias("end"),
            F.concat(left["blocks"], F.array_compact(taken)).cast(_BLOCKS).alias("blocks"),
        )

    def finished(left: Column) -> Column:
        rest = F.when(left["first"] < left["end"], F.sequence(left["first"], left["end"] - 1)).otherwise(F.array().cast("array<int>"))
        whole = F.transform(rest, lambda b: F.struct(F.lit(top).alias("level"), b.alias("block")))
        return F.concat(left["blocks"], whole.cast(_BLOCKS))

    days = F.struct(F.unix_date(start).alias("first"), F.unix_date(end).alias("end"), F.array().cast(_BLOCKS).alias("blocks"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(top - 1)), days, larger, finished)
