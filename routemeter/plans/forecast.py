"""Forecast of a reference day's final counts, while late visits are still arriving.

Chain ladder: a day's visits arrive over the following days. From the days before, a run knows
by which factor counts grow from one age to the next. The factors of all ages to come carry
the reference day's count as it stands to the one expected in the end. A run uses only what had
arrived when it started."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routemeter.functions.predicates import is_done
from routemeter.operators.visits import on_route_visits, without_holidays
from routemeter.settings import Settings

#: Days after the visit within which late visits arrive.
LATEST_AGE = 35
#: Days before the first run date from which growth is learned.
HISTORY = 120
COUNTS = ["done", "planned"]


def growth_by_run(visits: DataFrame, holidays: DataFrame, first: date, last: date, settings: Settings) -> DataFrame:
    """run_date, age, done, planned: the factors by which counts of that age still grow, as
    known at the start of every run date from ``first`` to ``last``.

    Visits are reduced to counts per day and age first. What follows is as large as the
    calendar, whatever the number of visits."""
    begin = first - timedelta(days=HISTORY)
    v = without_holidays(on_route_visits(visits, settings, (begin, last)), holidays, settings)
    age = F.greatest(F.lit(0), F.datediff(F.to_date("synced_at"), "visit_day")).alias("age")
    arrived = v.groupBy("visit_day", age).agg(F.count_if(is_done(F.col("checkin_type"), settings)).alias("done"), F.count("visit_id").alias("planned"))
    days = visits.sparkSession.range(1).select(F.explode(F.sequence(F.lit(begin), F.lit(last))).alias("visit_day"))
    grid = days.select("visit_day", F.explode(F.sequence(F.lit(0), F.lit(LATEST_AGE))).alias("age"))
    by_day = Window.partitionBy("visit_day").orderBy("age")
    filled = grid.join(arrived, ["visit_day", "age"], "left").select(
        "visit_day", "age", *[F.sum(F.coalesce(c, F.lit(0))).over(by_day).alias(c) for c in COUNTS]
    )
    # all days up to one of this age, now and a day of age before
    so_far = Window.partitionBy("age").orderBy("visit_day")
    aged = filled.select("visit_day", "age", *COUNTS, *[F.lag(c).over(by_day).alias(f"{c}_before") for c in COUNTS]).where("age > 0")
    steps = aged.select(
        # a run on this date is the first to know the day's count at this age
        F.expr("date_add(visit_day, age + 1)").alias("run_date"),
        "age",
        *[F.ln(F.coalesce(F.try_divide(F.sum(c).over(so_far), F.sum(f"{c}_before").over(so_far)), F.lit(1.0))).alias(c) for c in COUNTS],
    )
    to_come = Window.partitionBy("run_date").orderBy(F.desc("age"))
    factors = steps.select("run_date", (F.col("age") - 1).alias("age"), *[F.exp(F.sum(c).over(to_come)).alias(c) for c in COUNTS])
    return factors.where(F.col("run_date").between(F.lit(first), F.lit(last)))


def reference_day_forecast(impact: DataFrame, growth: DataFrame) -> DataFrame:
    """The reference day's counts as reported, as forecast, and as they are now. ``impact`` has
    a row for each run date (see ``audits.late_row_impact``)."""
    age = F.datediff("run_date", "reference_date") - 1
    known = impact.withColumn("age", age).join(growth, ["run_date", "age"], "left")
    forecast = known.select("*", *[(F.col(f"{c}_then") * F.coalesce(c, F.lit(1.0))).alias(f"forecast_{c}") for c in COUNTS])
    pct = F.try_divide(F.lit(100.0) * F.col("forecast_done"), F.col("forecast_planned")).alias("forecast_pct")
    return forecast.select("run_date", "reference_date", "done_then", "planned_then", "forecast_done", "forecast_planned", pct, "done_now", "planned_now")
