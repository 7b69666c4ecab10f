"""Adherence of economic groups, retail chains and customers.

Store text is parsed to a customer code once per visit in the scan; the daily
store counts are then joined to the (weighted) unit mappings. The code of
unparsable stores is an ordinary key, and after the daily reduction it is one
row per day, so its volume causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import measure
from routemeter.operators.dimensions import chain_units, group_units, with_unit
from routemeter.operators.periods import ALL_PERIODS
from routemeter.operators.text import position
from routemeter.plans.inputs import Inputs


def _rolled(inp: Inputs, daily: DataFrame, periods: tuple[str, ...], key: str) -> DataFrame:
    r = inp.rollup(daily, periods, [key])
    return r.select("run_date", "period", key, *measure())


def _branch(inp: Inputs, kind: str, names: tuple[str, ...]) -> DataFrame:
    """run_date, period, unit, done, planned of one branch (groups or chains),
    for all periods, shared by every section that reads it."""
    s, t = inp.settings, inp.tables

    def build() -> DataFrame:
        if kind == "groups":
            mapping = group_units(t.customer_groups, names)
        else:
            mapping = chain_units(t.customer_chains, t.chains, names, s)
        daily = with_unit(inp.stores, mapping, s)
        return inp.rollup(daily, ALL_PERIODS, ["unit"])

    return inp.shared(("units", kind, names), build)


def key_units(
    inp: Inputs,
    periods: tuple[str, ...] = ALL_PERIODS,
    use_groups: bool = True,
    use_chains: bool = True,
    groups: tuple[str, ...] | None = None,
    chains: tuple[str, ...] | None = None,
) -> DataFrame:
    """run_date, period, unit, measure for the key groups and/or key chains.

    The branches are summed after a bag union: a visit counts once per matching
    row in each branch, so twice in a name that is both a key group and a key chain."""
    s = inp.settings
    parts = []
    if use_groups:
        parts.append(_branch(inp, "groups", s.key_groups if groups is None else tuple(groups)))
    if use_chains:
        parts.append(_branch(inp, "chains", s.key_chains if chains is None else tuple(chains)))
    if not parts:
        parts.append(_branch(inp, "groups", ()))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    if len(parts) > 1:
        union = union.groupBy("run_date", "period", "unit").agg(
            F.sum("done").alias("done"), F.sum("planned").alias("planned")
        )
    if set(periods) != set(ALL_PERIODS):
        union = union.where(F.col("period").isin(*periods))
    return union.select("run_date", "period", "unit", *measure())


def with_unit_position(df: DataFrame) -> DataFrame:
    """position within each (run_date, period): planned descending, ties by unit."""
    return df.withColumn(
        "position", position(["run_date", "period"], [F.col("planned").desc(), F.col("unit")])
    )


def all_groups(inp: Inputs, periods: tuple[str, ...] = ("month",)) -> DataFrame:
    """run_date, period, group_name, measure for every economic group."""
    mapping = group_units(inp.tables.customer_groups, None)
    daily = with_unit(inp.stores, mapping, inp.settings)
    return _rolled(inp, daily, periods, "unit").withColumnRenamed("unit", "group_name")


def all_chains(inp: Inputs, periods: tuple[str, ...] = ("month",)) -> DataFrame:
    """run_date, period, chain_name, measure for every retail chain name."""
    t = inp.tables
    mapping = chain_units(t.customer_chains, t.chains, None, inp.settings)
    daily = with_unit(inp.stores, mapping, inp.settings)
    return _rolled(inp, daily, periods, "unit").withColumnRenamed("unit", "chain_name")


def by_customer(inp: Inputs, periods: tuple[str, ...] = ("month",)) -> DataFrame:
    """run_date, period, customer_code, measure; no dimension joined."""
    return _rolled(inp, inp.stores, periods, "customer_code")
