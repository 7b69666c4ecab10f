"""The dated history of leaders' areas, and adherence under the area of the day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from routemeter.functions.measures import adherence_pct
from routemeter.functions.names import label_or
from routemeter.operators.periods import period_days
from routemeter.operators.visits import daily_counts
from routemeter.plans.inputs import Inputs
from routemeter.sources.schemas import LEADER_AREA_PERIODS
from routemeter.sources.storage import read_if_written

VERSIONED = StructType(LEADER_AREA_PERIODS.fields + [StructField("version", IntegerType())])


def updated_periods(periods: DataFrame, leader_areas: DataFrame, effective: date) -> DataFrame:
    """The history after today's mapping took effect: open periods whose (leader, area)
    is no longer mapped end that day, newly mapped pairs begin, all else stays."""
    today = leader_areas.select("leader", "area").distinct()
    p, t = periods.alias("p"), today.alias("t")
    same = F.col("p.leader").eqNullSafe(F.col("t.leader")) & F.col("p.area").eqNullSafe(F.col("t.area"))
    is_open = F.col("valid_to").isNull()
    day = F.lit(effective)
    past = periods.where(~is_open)
    still = p.where(is_open).join(t, same, "left_semi")
    ended = p.where(is_open).join(t, same, "left_anti").withColumn("valid_to", day)
    begun = t.join(p.where(is_open), same, "left_anti").select(
        "leader", "area", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return past.unionByName(still).unionByName(ended).unionByName(begun).distinct()


def read_periods(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest complete version of the history under ``path`` and its number."""
    versions = read_if_written(spark, path, VERSIONED)
    newest = None if versions is None else versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None, 0
    return versions.where(F.col("version") == newest).drop("version"), newest


def write_periods(periods: DataFrame, path: str, version: int) -> None:
    """Add one version beside the earlier ones. It is a single file, since it grows only
    with the leaders, and so appears whole or not at all: readers and a failed run keep
    the version before."""
    rows = periods.repartition(1).withColumn("version", F.lit(version))
    rows.write.mode("append").partitionBy("version").parquet(path)


def area_restatement(inp: Inputs) -> DataFrame:
    """run_date, area and the month-to-date figures as known when the run started and as
    known now, each visit under the area that its leader had on its day.

    Visits are first reduced to counts per day, leader and sync day: a run knows the
    rows synced before its own day."""
    t, settings = inp.tables, inp.settings
    keys = {"leader": F.col("leader"), "sync_day": F.to_date("synced_at")}
    counts = daily_counts(t.visits, t.holidays, settings, keys, inp.scope.bounds, inp.holiday_days)
    held = t.leader_area_periods.withColumnRenamed("leader", "holder")
    day = F.col("visit_day")
    on_day = (
        (F.col("leader") == F.col("holder"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    area = label_or(F.col("area"), settings.unknown_area).alias("area")
    daily = counts.join(held, on_day, "left").groupBy("visit_day", "sync_day", area).agg(
        F.sum("done").alias("done"), F.sum("planned").alias("planned")
    )
    runs = period_days(inp.periods(("month",))).select("run_date", "visit_day")
    known = F.col("sync_day") < F.col("run_date")
    sums = daily.join(runs, "visit_day").groupBy("run_date", "area").agg(
        *[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"{c}_then") for c in ("done", "planned")],
        *[F.sum(c).alias(f"{c}_now") for c in ("done", "planned")],
    )

    def figures(when: str) -> list:
        done, planned = F.col(f"done_{when}"), F.col(f"planned_{when}")
        return [done, planned, adherence_pct(done, planned).alias(f"pct_{when}")]

    return sums.select("run_date", "area", *figures("then"), *figures("now"))
