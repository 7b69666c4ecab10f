"""Scorecards: two periods side by side with display text, band and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import banded_pct_text, pct_text
from routemeter.operators.text import area_order_keys, position
from routemeter.plans import adherence, units
from routemeter.plans.inputs import Inputs

SCORE_COLUMNS = ["short_pct", "month_pct", "short_text", "month_text", "position"]


def _texts(df: DataFrame) -> DataFrame:
    return df.withColumn("short_text", pct_text(F.col("short_pct"))).withColumn(
        "month_text", banded_pct_text(F.col("month_pct"))
    )


def _pcts(df: DataFrame, short: str, keys: list[str], how: str) -> DataFrame:
    """Align the short period and the month on ``keys`` per run date."""
    cols = ["run_date", *keys]
    s = df.where(F.col("period") == short).select(*cols, F.col("adherence_pct").alias("short_pct"))
    m = df.where(F.col("period") == "month").select(*cols, F.col("adherence_pct").alias("month_pct"))
    return s.join(m, cols, how)


def area_scorecard(inp: Inputs, short: str = "day") -> DataFrame:
    """run_date, area, short_pct, month_pct, texts, position: areas with a row in
    the short period, in the preferred order."""
    figures = adherence.by_area(inp, (short, "month"))
    card = _texts(_pcts(figures, short, ["area"], "left"))
    order = area_order_keys(F.col("area"), inp.settings)
    return card.withColumn("position", position(["run_date"], order)).select(
        "run_date", "area", *SCORE_COLUMNS
    )


def unit_scorecard(inp: Inputs, short: str = "day", use_chains: bool = True) -> DataFrame:
    """run_date, unit, short_pct, month_pct, texts, position: units with a row in
    either period, in code-point order of name."""
    figures = units.key_units(inp, (short, "month"), use_groups=True, use_chains=use_chains)
    card = _texts(_pcts(figures, short, ["unit"], "full"))
    return card.withColumn("position", position(["run_date"], [F.col("unit")])).select(
        "run_date", "unit", *SCORE_COLUMNS
    )


def worker_scorecard(inp: Inputs) -> DataFrame:
    """run_date, area, worker, pcts, texts, position: named workers with planned
    visits on the reference day, alphabetical within each area."""
    figures = adherence.by_area_worker(inp, ("day", "month")).where(F.col("worker").isNotNull())
    day = figures.where((F.col("period") == "day") & (F.col("planned") > 0)).select(
        "run_date", "area", "worker", F.col("adherence_pct").alias("short_pct")
    )
    month = figures.where(F.col("period") == "month").select(
        "run_date", "area", "worker", F.col("adherence_pct").alias("month_pct")
    )
    card = _texts(day.join(month, ["run_date", "area", "worker"], "left"))
    order = [F.lower(F.col("worker")), F.col("worker")]
    return card.withColumn("position", position(["run_date", "area"], order)).select(
        "run_date", "area", "worker", *SCORE_COLUMNS
    )
