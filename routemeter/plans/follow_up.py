"""What to act on: stores that are being missed, teams that moved the company-wide
figure, and leader names to repair."""

from __future__ import annotations

import unicodedata
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from routemeter.functions.codes import customer_code
from routemeter.operators.visits import daily_counts
from routemeter.plans.inputs import Inputs
from routemeter.settings import Settings


def missed_stores(visits: DataFrame, holidays: DataFrame, run_date: date, settings: Settings) -> DataFrame:
    """customer_code, last_done_day, missed_days, first_missed_day, leaders for customers
    with planned visits since their last done one, before ``run_date``.

    Visits are first reduced to one row per customer, day and leader, so a window over a
    customer holds at most its days and leaders, however often rows repeat."""
    past = visits.where(F.col("visit_ts") < F.lit(run_date).cast("timestamp_ntz"))
    keys = {"customer_code": customer_code(F.col("point_of_sale"), settings), "leader": F.col("leader")}
    daily = daily_counts(past, holidays, settings, keys).where(F.col("customer_code") != settings.unknown_customer_code)
    last_done = F.max(F.when(F.col("done") > 0, F.col("visit_day"))).over(Window.partitionBy("customer_code"))
    missed = (
        daily.withColumn("last_done_day", last_done)
        .where((F.col("planned") > 0) & (F.col("last_done_day").isNull() | (F.col("visit_day") > F.col("last_done_day"))))
        .groupBy("customer_code", "last_done_day", "visit_day")
        .agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    )
    return missed.groupBy("customer_code", "last_done_day").agg(
        F.count(F.lit(1)).alias("missed_days"),
        F.min("visit_day").alias("first_missed_day"),
        F.max_by("leaders", "visit_day").alias("leaders"),
    )


def change_drivers(inp: Inputs) -> DataFrame:
    """month, leader, their counts in the month and the one before, and the percentage
    points by which their team moved the company-wide adherence between the two.

    A team's share is what it did beyond the earlier company-wide rate, as part of all
    planned visits; the difference of its two shares adds up over the teams."""
    month = F.trunc("visit_day", "month")
    now = inp.leader_days.groupBy(month.alias("month"), "leader").agg(
        F.sum("done").alias("done"), F.sum("planned").alias("planned")
    )
    none = F.lit(0).cast("long")
    both = now.select("month", "leader", "done", "planned", none.alias("prev_done"), none.alias("prev_planned")).union(
        now.select(F.add_months("month", 1), "leader", none, none, "done", "planned")
    )
    counts = ["done", "planned", "prev_done", "prev_planned"]
    teams = both.groupBy("month", "leader").agg(*[F.sum(c).alias(c) for c in counts])
    company = both.groupBy("month").agg(*[F.sum(c).cast("double").alias(f"all_{c}") for c in counts])
    company = company.where((F.col("all_planned") > 0) & (F.col("all_prev_planned") > 0))
    rate = F.col("all_prev_done") / F.col("all_prev_planned")

    def share(prefix: str) -> Column:
        return (F.col(f"{prefix}done") - rate * F.col(f"{prefix}planned")) / F.col(f"all_{prefix}planned")

    points = F.round(F.lit(100.0) * (share("") - share("prev_")), 6)
    return teams.join(company, "month").select("month", "leader", *counts, points.alias("points"))


#: Names at most this many edits apart may mean the same leader.
MAX_EDITS = 2


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names without accents, case and surplus spaces. Spark has no function that takes
    accents off a text, so this runs in Python, on distinct names only."""

    def fold(name: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(plain.lower().split())

    return names.map(fold, na_action="ignore")


def name_repairs(visits: DataFrame, leader_areas: DataFrame) -> DataFrame:
    """leader, n_rows, distance, suggestions for each visit leader without an area row: the
    mapped names closest to it, if at most ``MAX_EDITS`` edits away.

    A mapped name is cut into one part more than the edits allowed, so that a name within
    reach holds at least one part unchanged, moved by no more places than the edits.
    Names meet by an equal part and are then compared in full."""
    mapped = leader_areas.select(F.col("leader").alias("name")).where(F.col("name").isNotNull()).distinct()
    unknown = visits.where(F.col("leader").isNotNull()).groupBy("leader").agg(F.count(F.lit(1)).alias("n_rows"))
    unknown = unknown.join(mapped, F.col("leader") == F.col("name"), "left_anti")

    parts = MAX_EDITS + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("part")
    begin = F.floor(F.col("size") * F.col("part") / parts).cast("int")
    length = F.floor(F.col("size") * (F.col("part") + 1) / parts).cast("int") - begin
    known = mapped.select("name", folded("name").alias("plain_name"))
    known = known.select("*", F.char_length("plain_name").alias("size"), part)
    known = known.withColumn("piece", F.substring("plain_name", begin + 1, length))

    near = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    tried = unknown.select("leader", folded("leader").alias("plain"))
    tried = tried.select("*", F.explode(near).alias("longer")).withColumn("size", F.char_length("plain") + F.col("longer"))
    tried = tried.where(F.col("size") >= 0)
    tried = tried.select("*", part).select("*", F.explode(near).alias("moved")).withColumn("start", begin + F.col("moved"))
    tried = tried.where((F.col("start") >= 0) & (F.col("start") + length <= F.char_length("plain")))
    tried = tried.withColumn("piece", F.substring("plain", F.col("start") + 1, length))

    pairs = tried.join(known, ["size", "part", "piece"]).select("leader", "plain", "name", "plain_name").distinct()
    close = pairs.select("leader", "name", F.levenshtein("plain", "plain_name", MAX_EDITS).alias("distance"))
    close = close.where(F.col("distance") >= 0).groupBy("leader", "distance").agg(
        F.array_sort(F.collect_set("name")).alias("suggestions")
    )
    best = close.groupBy("leader").agg(F.min(F.struct("distance", "suggestions")).alias("best"))
    return unknown.join(best, "leader", "left").select(
        "leader",
        "n_rows",
        F.col("best.distance").alias("distance"),
        F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"),
    )
