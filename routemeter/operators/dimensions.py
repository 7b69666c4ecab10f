"""Dimension mappings reduced to (key, label, weight).

Repeated dimension rows multiply visits. Instead of joining every repeated row,
each mapping is grouped to distinct (key, label) pairs with a row count, and
counts are multiplied by that weight: the same totals from a smaller join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.names import label_or
from routemeter.settings import Settings


def area_mapping(leader_areas: DataFrame, settings: Settings) -> DataFrame:
    """leader (as stored), area label (trimmed; blank or NULL as the unknown area), weight."""
    return (
        leader_areas.where(F.col("leader").isNotNull())
        .groupBy("leader", label_or(F.col("area"), settings.unknown_area).alias("area"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _weighted(df: DataFrame, weight: str = "weight") -> DataFrame:
    w = F.col(weight)
    return df.withColumn("done", F.col("done") * w).withColumn("planned", F.col("planned") * w).drop(weight)


def with_area(
    daily: DataFrame,
    leader_areas: DataFrame,
    settings: Settings,
    keep_unmapped: bool,
    mapping: DataFrame | None = None,
) -> DataFrame:
    """Attach the area of each row's leader, matched exactly (or under the
    configured name collation).

    A leader in two areas (or listed twice) counts once per row. With
    ``keep_unmapped`` a leader without a row lands in the unknown area; without
    it such rows are dropped. ``mapping`` is a prepared ``area_mapping``.
    """
    if mapping is None:
        mapping = area_mapping(leader_areas, settings)
    how = "left" if keep_unmapped else "inner"
    joined = join_on_leader(daily, mapping, how, settings)
    if keep_unmapped:
        joined = joined.select(
            *[c for c in daily.columns],
            F.coalesce(F.col("area"), F.lit(settings.unknown_area)).alias("area"),
            F.coalesce(F.col("weight"), F.lit(1)).alias("weight"),
        )
    return _weighted(joined)


def join_on_leader(left: DataFrame, right: DataFrame, how: str, settings: Settings) -> DataFrame:
    """Join on the leader name: exactly, or under ``settings.name_collation``.
    The result keeps the left side's leader column."""
    if settings.name_collation is None:
        return left.join(right, "leader", how)
    c = settings.name_collation
    r = right.withColumnRenamed("leader", "_right_leader")
    cond = F.collate(left["leader"], c) == F.collate(r["_right_leader"], c)
    return left.join(r, cond, how).drop("_right_leader")


def group_units(customer_groups: DataFrame, names: tuple[str, ...] | None) -> DataFrame:
    """customer_code, unit (group name as stored), weight; only ``names`` when given."""
    g = customer_groups.where(F.col("customer_code").isNotNull() & F.col("group_name").isNotNull())
    if names is not None:
        g = g.where(F.col("group_name").isin(*names)) if names else g.limit(0)
    return g.groupBy("customer_code", F.col("group_name").alias("unit")).agg(F.count(F.lit(1)).alias("weight"))


def chain_units(
    customer_chains: DataFrame, chains: DataFrame, names: tuple[str, ...] | None, settings: Settings
) -> DataFrame:
    """customer_code, unit (chain name as stored), weight: one per pair of a
    customer_chains row and a chains row with its code; only ``names`` when given."""
    ch = chains.where(F.col("chain_code").isNotNull() & F.col("chain_name").isNotNull())
    if names is not None:
        ch = ch.where(F.col("chain_name").isin(*names)) if names else ch.limit(0)
    cc = customer_chains.where(F.col("customer_code").isNotNull() & F.col("chain_code").isNotNull())
    pairs = cc.join(ch, "chain_code")
    return pairs.groupBy("customer_code", F.col("chain_name").alias("unit")).agg(F.count(F.lit(1)).alias("weight"))


def with_unit(daily_stores: DataFrame, mapping: DataFrame, settings: Settings) -> DataFrame:
    """Daily store counts joined to a unit mapping and weighted."""
    d = daily_stores.withColumn("customer_code", F.col("customer_code").cast("long"))
    joined = d.join(mapping, "customer_code")
    return _weighted(joined)
