"""Whole-table series: daily bases, visit-day and calendar-month adherence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import measure
from routemeter.functions.names import clean_name
from routemeter.operators.dimensions import join_on_leader, with_area
from routemeter.operators.visits import on_route_visits, without_holidays
from routemeter.plans.inputs import Inputs


def _summed(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("done").alias("done"), F.sum("planned").alias("planned"))


def daily_worker_counts(inp: Inputs) -> DataFrame:
    """visit_day, leader (as stored), worker (trimmed, NULL when blank), done, planned."""
    team = inp.team.withColumn("worker", clean_name(F.col("worker")))
    return _summed(team, ["visit_day", "leader", "worker"])


def daily_customer_counts(inp: Inputs) -> DataFrame:
    """visit_day, customer_code, done, planned."""
    return inp.stores.select("visit_day", "customer_code", "done", "planned")


def overall_daily(inp: Inputs) -> DataFrame:
    """visit_day, measure for every visit day with eligible rows."""
    return inp.days.select("visit_day", *measure())


def area_months(inp: Inputs) -> DataFrame:
    """month, area, measure per calendar month of the visit day."""
    daily = with_area(inp.leader_days, inp.tables.leader_areas, inp.settings, True, inp.area_map)
    monthly = _summed(daily.withColumn("month", F.trunc("visit_day", "month")), ["month", "area"])
    return monthly.select("month", "area", *measure())


def leader_months(inp: Inputs) -> DataFrame:
    """month, leader (as stored), area, measure per calendar month; unmapped leaders
    under the unknown area, a leader in two areas once per area."""
    daily = with_area(inp.leader_days, inp.tables.leader_areas, inp.settings, True, inp.area_map)
    monthly = _summed(daily.withColumn("month", F.trunc("visit_day", "month")), ["month", "leader", "area"])
    return monthly.select("month", "leader", "area", *measure())


def area_worker_months(inp: Inputs) -> DataFrame:
    """month, area, worker, measure; leaders without an area are left out."""
    team = inp.team.withColumn("worker", clean_name(F.col("worker")))
    daily = with_area(team, inp.tables.leader_areas, inp.settings, False, inp.area_map)
    monthly = _summed(daily.withColumn("month", F.trunc("visit_day", "month")), ["month", "area", "worker"])
    return monthly.select("month", "area", "worker", *measure())


def active_workers(inp: Inputs, relative_error: float = 0.01) -> DataFrame:
    """month, area, workers: approximate distinct named workers with eligible rows.

    The visits are sketched as they are read: holidays and areas are small enough to join
    on the way, and the HyperLogLog++ sketches merge map-side, so that the shuffle holds
    one sketch per task, month and area instead of a list of workers."""
    t = inp.tables
    visits = on_route_visits(t.visits, inp.settings, inp.scope.bounds).select("visit_day", "leader", "worker")
    counted = without_holidays(visits, t.holidays, inp.settings, inp.holiday_days)
    placed = join_on_leader(counted, inp.area_map, "inner", inp.settings)
    sketched = placed.groupBy(F.trunc("visit_day", "month").alias("month"), "area").agg(
        F.approx_count_distinct(clean_name(F.col("worker")), relative_error).cast("long").alias("workers")
    )
    return sketched.where("workers > 0")
