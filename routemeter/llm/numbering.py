"""Gapless numbers and running sums over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def running_sum(rows: DataFrame, by: list[str], order: list[str], weight: Column, name: str, part: Column | None = None) -> DataFrame:
    """Adds column ``name``: the sum of ``weight`` over the rows of the same ``by`` group
    that come before this one.

    A group is dealt into ``PARTS`` parts by a hash of ``order``, or by ``part``, which is
    then the leading order. Parts are summed first, so that a row's number is the sum of
    the parts before its own plus a running sum within it. ``order`` should tell different
    rows apart; rows alike in it are interchangeable."""
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)) if part is None else part
    dealt = rows.withColumn("_part", part).withColumn("_weight", weight)
    sums = dealt.groupBy(*by, "_part").agg(F.sum("_weight").alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_part").alias("_of"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    match = F.col("_part") == F.col("_of")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(starts, match).withColumn(name, (F.col("_start") + F.coalesce(F.sum("_weight").over(within), F.lit(0))).cast("long")).select(*rows.columns, name)


def number_rows(rows: DataFrame, by: list[str], order: list[str], name: str, part: Column | None = None) -> DataFrame:
    """Adds column ``name``: gapless numbers from 0 within each ``by`` group."""
    return running_sum(rows, by, order, F.lit(1), name, part)
