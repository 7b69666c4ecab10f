"""Reporting periods of run dates, and rolling daily counts up to them.

A run date R reports on its reference day (R minus 2 on Mondays, else minus 1):
the day [ref, ref+1), the week [Monday of ref, that Monday+6) and the month
[first of ref's month, R). Run dates are rows of a DataFrame, so one plan
serves a single day or a backfill of many.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemeter.functions.calendar import (
    day_label,
    is_sending_day,
    month_label,
    month_start,
    reference_day,
    week_label,
    week_start,
)
from routemeter.operators.day_blocks import covering_blocks, in_blocks
from routemeter.settings import Settings

ALL_PERIODS = ("day", "week", "month")
# Longest period in days: a month to date that ends on a Monday the 2nd.
_MAX_PERIOD_DAYS = 33
# Periods are made up of blocks of up to 2 ** 5 days.
_TOP_BLOCK = 5
# Up to this number of run dates, a day lies in too few periods for blocks to pay.
_FEW_RUN_DATES = 7


def as_date(value: date | str) -> date:
    """A date, an ISO date text, or 'today' (the clock of the machine building the plan)."""
    if isinstance(value, date):
        return value
    return date.today() if value == "today" else date.fromisoformat(value)


def date_range(first: date | str, last: date | str) -> tuple[date, date]:
    """Both ends as dates; a range that ends before it begins is an error."""
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError(f"the first date, {first}, is after the last, {last}")
    return first, last


def run_dates_between(spark: SparkSession, first: date | str, last: date | str) -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, both included."""
    first, last = date_range(first, last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date")
    )


def single_run_date(spark: SparkSession, run_date: date | str) -> DataFrame:
    return run_dates_between(spark, run_date, run_date)


def _reference(d: date) -> date:
    return d - timedelta(days=2 if d.weekday() == 0 else 1)


def visit_bounds(first: date | str, last: date | str) -> tuple[date, date]:
    """Smallest ``[lo, hi)`` of visit days that the periods of the run dates in
    ``[first, last]`` can touch; used as a literal filter for scan pruning."""
    first, last = date_range(first, last)
    lo, hi = None, None
    d = first
    while d <= last:
        ref = _reference(d)
        monday = ref - timedelta(days=ref.weekday())
        start = min(monday, ref.replace(day=1))
        end = max(d, monday + timedelta(days=6))
        lo = start if lo is None else min(lo, start)
        hi = end if hi is None else max(hi, end)
        d += timedelta(days=1)
    return lo, hi


def period_table(run_dates: DataFrame, periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
    """run_date, reference_date, period, start_date, end_date (exclusive), label;
    Sundays have no periods."""
    r = run_dates.select("run_date").where(is_sending_day(F.col("run_date"))).distinct()
    ref = reference_day(F.col("run_date"))
    monday = week_start(ref)
    first = month_start(ref)
    shapes = {
        "day": (ref, F.date_add(ref, 1), day_label(ref)),
        "week": (monday, F.date_add(monday, 6), week_label(monday)),
        "month": (first, F.col("run_date"), month_label(first)),
    }
    rows = [
        F.struct(
            F.lit(p).alias("period"),
            shapes[p][0].alias("start_date"),
            shapes[p][1].alias("end_date"),
            shapes[p][2].alias("label"),
        )
        for p in periods
    ]
    return r.select("run_date", ref.alias("reference_date"), F.inline(F.array(*rows)))


def period_days(periods: DataFrame) -> DataFrame:
    """One row per (run_date, period, visit_day) inside the period."""
    return periods.select(
        "run_date",
        "period",
        F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("visit_day"),
    )


def period_blocks(periods: DataFrame) -> DataFrame:
    """One row per (run_date, period) and block of days that makes it up."""
    blocks = covering_blocks(F.col("start_date"), F.col("end_date"), _TOP_BLOCK)
    return periods.select("run_date", "period", F.inline(blocks))


def _summed(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("done").alias("done"), F.sum("planned").alias("planned"))


def rollup(
    daily: DataFrame,
    periods: DataFrame,
    keys: list[str],
    settings: Settings,
    n_run_dates: int | None = None,
) -> DataFrame:
    """Sum daily counts over the days of each period: run_date, period, keys,
    done, planned. Only (period, key) pairs with at least one daily row appear.

    For a few run dates, each day meets the periods that hold it. A day of a backfill lies in
    up to a month of them, so there the days are first summed to blocks, of which a period takes
    few. Each key's days are brought together before that; what follows needs no shuffle.

    A known number of run dates bounds the rows of the periods' days and blocks, and within the
    limit they are broadcast. Else the planner chooses the join."""
    small = n_run_dates is not None and n_run_dates * len(ALL_PERIODS) * _MAX_PERIOD_DAYS <= settings.broadcast_row_limit
    if n_run_dates is not None and n_run_dates <= _FEW_RUN_DATES:
        parts, on, rows = period_days(periods), ["visit_day"], daily
    else:
        parts, on = period_blocks(periods), ["level", "block"]
        by_day = _summed(daily, ["visit_day", *keys])
        by_key = by_day.repartition(*keys) if keys else by_day
        rows = _summed(in_blocks(by_key, _TOP_BLOCK), [*on, *keys])
    return _summed(rows.join(F.broadcast(parts) if small else parts, on), ["run_date", "period", *keys])
