"""Adherence by grain: overall, area, leader and worker, per period of each run date.

All figures roll up from the daily team counts; dimensions are joined to those
counts (weighted by repeated mapping rows), never to the raw visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import measure
from routemeter.functions.names import clean_name
from routemeter.operators.dimensions import with_area
from routemeter.operators.periods import ALL_PERIODS
from routemeter.operators.text import position
from routemeter.plans.inputs import Inputs

MEASURE = ["done", "planned", "adherence_pct"]


def _rolled(inp: Inputs, daily: DataFrame, periods: tuple[str, ...], keys: list[str]) -> DataFrame:
    r = inp.rollup(daily, periods, keys)
    return r.select("run_date", "period", *keys, *measure())


def only(df: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Rows of the given periods from a table computed for all periods."""
    if set(periods) == set(ALL_PERIODS):
        return df
    return df.where(F.col("period").isin(*periods))


def overall(inp: Inputs, periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
    """run_date, period, start_date, end_date, label, done, planned, adherence_pct:
    one row per period even without visits (0, 0, NULL)."""
    return only(inp.shared(("overall",), lambda: _overall(inp)), periods)


def _overall(inp: Inputs, periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
    p = inp.periods(periods)
    r = inp.rollup(inp.days, periods, [])
    joined = p.join(r, ["run_date", "period"], "left").select(
        "run_date",
        "period",
        "start_date",
        "end_date",
        "label",
        F.coalesce(F.col("done"), F.lit(0)).alias("done"),
        F.coalesce(F.col("planned"), F.lit(0)).alias("planned"),
    )
    return joined.select("run_date", "period", "start_date", "end_date", "label", *measure())


def area_daily(inp: Inputs, keep_unmapped: bool = True, with_worker: bool = False) -> DataFrame:
    """Daily counts with the area label of each leader (and the cleaned worker)."""
    if with_worker:
        base = inp.team.withColumn("worker", clean_name(F.col("worker")))
    else:
        base = inp.leader_days
    return with_area(base, inp.tables.leader_areas, inp.settings, keep_unmapped, inp.area_map)


def by_area(inp: Inputs, periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
    """run_date, period, area, measure; unmapped leaders under the unknown area."""
    full = inp.shared(("area",), lambda: _rolled(inp, area_daily(inp), ALL_PERIODS, ["area"]))
    return only(full, periods)


def with_area_position(df: DataFrame) -> DataFrame:
    """position from 1 within each (run_date, period) in code-point order of area."""
    return df.withColumn("position", position(["run_date", "period"], [F.col("area")]))


def single_area(inp: Inputs, area: str, periods: tuple[str, ...] = ("day", "month")) -> DataFrame:
    """run_date, period, area, measure for one area label; always one row per period."""
    daily = area_daily(inp).where(F.col("area") == F.lit(area))
    p = inp.periods(periods)
    r = inp.rollup(daily, periods, [])
    joined = p.join(r, ["run_date", "period"], "left").select(
        "run_date",
        "period",
        F.lit(area).alias("area"),
        F.coalesce(F.col("done"), F.lit(0)).alias("done"),
        F.coalesce(F.col("planned"), F.lit(0)).alias("planned"),
    )
    return joined.select("run_date", "period", "area", *measure())


def by_leader_area(inp: Inputs, periods: tuple[str, ...] = ALL_PERIODS, leader: str | None = None) -> DataFrame:
    """run_date, period, leader (as stored), area, measure."""
    daily = area_daily(inp)
    if leader is not None:
        daily = daily.where(F.col("leader") == F.lit(leader))
    return _rolled(inp, daily, periods, ["leader", "area"])


def by_leader_worker(inp: Inputs, periods: tuple[str, ...] = ("day", "month")) -> DataFrame:
    """run_date, period, leader (as stored), worker (trimmed, NULL when blank), measure."""
    daily = inp.team.withColumn("worker", clean_name(F.col("worker")))
    return _rolled(inp, daily, periods, ["leader", "worker"])


def by_area_worker(inp: Inputs, periods: tuple[str, ...] = ("day", "month")) -> DataFrame:
    """run_date, period, area, worker, measure; leaders without an area are left out."""
    if "week" in periods:
        daily = area_daily(inp, keep_unmapped=False, with_worker=True)
        return _rolled(inp, daily, periods, ["area", "worker"])
    short = ("day", "month")

    def build() -> DataFrame:
        return _rolled(inp, area_daily(inp, keep_unmapped=False, with_worker=True), short, ["area", "worker"])

    full = inp.shared(("area_worker",), build)
    return full if set(periods) == set(short) else full.where(F.col("period").isin(*periods))


def area_has_workers(inp: Inputs) -> DataFrame:
    """run_date, area for areas with a named worker in the day or month period."""
    def build() -> DataFrame:
        aw = by_area_worker(inp, ("day", "month"))
        return aw.where(F.col("worker").isNotNull()).select("run_date", "area").distinct()

    return inp.shared(("staffed_areas",), build, keep=False)
