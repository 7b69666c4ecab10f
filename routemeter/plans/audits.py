"""Data-quality views over the raw tables, for load checks and fixing dimensions.

Each view aggregates the fact table first (map-side partial aggregation keeps a
hot key to one row per task) and only then joins or parses, on distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.codes import customer_code
from routemeter.functions.measures import adherence_pct
from routemeter.functions.names import label_or
from routemeter.functions.predicates import is_done, on_route
from routemeter.operators.visits import holiday_days, on_route_visits, without_holidays
from routemeter.settings import Settings
from routemeter.sources.schemas import VISITS


def unmapped_leaders(visits: DataFrame, leader_areas: DataFrame, settings: Settings) -> DataFrame:
    """leader, n_rows, first_day, last_day for visit leaders without an area row."""
    day = F.to_date("visit_ts")
    per_leader = visits.groupBy("leader").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    known = leader_areas.select("leader").where(F.col("leader").isNotNull()).distinct()
    return per_leader.join(known, "leader", "left_anti")


def _texts(visits: DataFrame) -> DataFrame:
    """point_of_sale, n_rows: distinct store texts with their visit counts."""
    return visits.groupBy("point_of_sale").agg(F.count(F.lit(1)).alias("n_rows"))


def store_codes(visits: DataFrame, settings: Settings) -> DataFrame:
    """point_of_sale, customer_code for every distinct store text."""
    texts = visits.select("point_of_sale").distinct()
    return texts.select("point_of_sale", customer_code(F.col("point_of_sale"), settings).alias("customer_code"))


def unparsed_store_codes(visits: DataFrame, settings: Settings) -> DataFrame:
    """point_of_sale, n_rows for store texts that give the unknown-customer code."""
    t = _texts(visits)
    code = customer_code(F.col("point_of_sale"), settings)
    return t.where(code == settings.unknown_customer_code).select("point_of_sale", "n_rows")


def unknown_customer_codes(
    visits: DataFrame, customer_groups: DataFrame, customer_chains: DataFrame, settings: Settings
) -> DataFrame:
    """customer_code, n_rows for parsed codes in neither the group nor the chain mapping."""
    code = customer_code(F.col("point_of_sale"), settings)
    per_code = visits.groupBy(code.alias("customer_code")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = (
        customer_groups.select("customer_code")
        .unionByName(customer_chains.select("customer_code"))
        .where(F.col("customer_code").isNotNull())
        .distinct()
    )
    unknown = per_code.withColumn("code", F.col("customer_code").cast("long")).join(
        known.withColumnRenamed("customer_code", "code"), "code", "left_anti"
    )
    return unknown.select("customer_code", F.col("n_rows").cast("long").alias("n_rows"))


def repeated_visit_ids(visits: DataFrame, settings: Settings) -> DataFrame:
    """visit_id, n_rows, n_versions, first_synced, last_synced for ids on two or more rows.

    A narrow count per id finds the repeated ids first; only their rows (a few
    percent of the table) are then grouped on all columns (NULLs equal), which
    spreads a hot id over its versions, and merged again per id. How the repeated
    ids reach the rows is left to the planner, which knows their size once counted."""
    cols = [f.name for f in VISITS.fields]
    with_id = visits.where(F.col("visit_id").isNotNull())
    repeated = (
        with_id.groupBy("visit_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("visit_id")
    )
    rows = with_id.join(repeated, "visit_id", "left_semi")
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("visit_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("synced_at").alias("first_synced"),
        F.max("synced_at").alias("last_synced"),
    )
    return per_id.select(
        "visit_id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"), "first_synced", "last_synced"
    )


def holiday_visits(visits: DataFrame, holidays: DataFrame, settings: Settings) -> DataFrame:
    """holiday, n_rows, on_route_rows, done, planned per holiday with visits."""
    ok = on_route(F.col("off_route"), settings)
    per_day = (
        visits.where(F.col("visit_ts").isNotNull())
        .groupBy(F.to_date("visit_ts").alias("visit_day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(ok).alias("on_route_rows"),
            F.count_if(ok & is_done(F.col("checkin_type"), settings)).alias("done"),
            F.count_if(ok & F.col("visit_id").isNotNull()).alias("planned"),
        )
    )
    return per_day.join(holiday_days(holidays), "visit_day").select(
        F.col("visit_day").alias("holiday"),
        *[F.col(c).cast("long") for c in ("n_rows", "on_route_rows", "done", "planned")],
    )


def leaders_in_several_areas(leader_areas: DataFrame, settings: Settings) -> DataFrame:
    """leader, n_rows, areas for leaders mapped to two or more area labels."""
    labelled = leader_areas.where(F.col("leader").isNotNull()).withColumn(
        "label", label_or(F.col("area"), settings.unknown_area)
    )
    per_leader = labelled.groupBy("leader").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("label")).alias("areas")
    )
    return per_leader.where(F.size("areas") >= 2)


def customers_in_several_groups(customer_groups: DataFrame, customer_chains: DataFrame) -> DataFrame:
    """customer_code, group_rows, chain_rows, groups, chains for codes with two or
    more rows in either mapping."""
    g = customer_groups.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("group_rows"), F.array_sort(F.collect_set("group_name")).alias("groups")
    )
    c = customer_chains.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("chain_rows"), F.array_sort(F.collect_set("chain_code")).alias("chains")
    )
    both = g.join(c, "customer_code", "full")
    out = both.select(
        "customer_code",
        F.coalesce(F.col("group_rows"), F.lit(0)).cast("long").alias("group_rows"),
        F.coalesce(F.col("chain_rows"), F.lit(0)).cast("long").alias("chain_rows"),
        F.coalesce(F.col("groups"), F.array().cast("array<string>")).alias("groups"),
        F.coalesce(F.col("chains"), F.array().cast("array<bigint>")).alias("chains"),
    )
    return out.where((F.col("group_rows") >= 2) | (F.col("chain_rows") >= 2))


def off_route_values(visits: DataFrame, settings: Settings) -> DataFrame:
    """off_route, on_route, n_rows per distinct flag spelling, NULL included."""
    per_value = visits.groupBy("off_route").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_value.select("off_route", on_route(F.col("off_route"), settings).alias("on_route"), "n_rows")


def checkin_type_profile(visits: DataFrame, settings: Settings) -> DataFrame:
    """checkin_type, counts_as_done, n_rows, n_planned per distinct spelling."""
    per_value = visits.groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("visit_id").alias("n_planned")
    )
    return per_value.select(
        "checkin_type",
        is_done(F.col("checkin_type"), settings).alias("counts_as_done"),
        F.col("n_rows").cast("long"),
        F.col("n_planned").cast("long"),
    )


def daily_visit_audit(visits: DataFrame, holidays: DataFrame, settings: Settings) -> DataFrame:
    """Per visit day: rows, NULL ids, off-route rows, holiday flag, eligible, done, planned."""
    ok = on_route(F.col("off_route"), settings)
    per_day = (
        visits.where(F.col("visit_ts").isNotNull())
        .groupBy(F.to_date("visit_ts").alias("visit_day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("visit_id").isNull()).alias("null_ids"),
            F.count_if(~ok).alias("off_route_rows"),
            F.count_if(ok).alias("on_route"),
            F.count_if(ok & is_done(F.col("checkin_type"), settings)).alias("on_route_done"),
            F.count_if(ok & F.col("visit_id").isNotNull()).alias("on_route_planned"),
        )
    )
    flagged = per_day.join(
        holiday_days(holidays).withColumn("is_holiday", F.lit(True)), "visit_day", "left"
    )
    holiday = F.coalesce(F.col("is_holiday"), F.lit(False))

    def unless_holiday(c: str):
        return F.when(holiday, F.lit(0)).otherwise(F.col(c)).cast("long")

    return flagged.select(
        "visit_day",
        F.col("n_rows").cast("long"),
        F.col("null_ids").cast("long"),
        F.col("off_route_rows").cast("long"),
        holiday.alias("is_holiday"),
        unless_holiday("on_route").alias("eligible"),
        unless_holiday("on_route_done").alias("done"),
        unless_holiday("on_route_planned").alias("planned"),
    )


def late_row_impact(
    visits: DataFrame, holidays: DataFrame, periods: DataFrame, settings: Settings, bounds=None
) -> DataFrame:
    """Per run date: the reference-day figure as known when the run started
    (rows synced before the run date) against the figure now, and the late rows.

    A visit day is the reference day of at most one run date (the next day, or the
    Monday after a Saturday), so each row's cut-off is known from its own day and
    the rows reduce to one per day before the run dates are joined."""
    v = without_holidays(on_route_visits(visits, settings, bounds), holidays, settings)
    day = F.col("visit_day")
    cutoff = F.date_add(day, F.when(F.weekday(day) == 5, F.lit(2)).otherwise(F.lit(1))).cast("timestamp_ntz")
    early = F.col("synced_at") < cutoff
    done = is_done(F.col("checkin_type"), settings)
    planned = F.col("visit_id").isNotNull()
    per_day = v.groupBy("visit_day").agg(
        F.count_if(done & early).alias("done_then"),
        F.count_if(planned & early).alias("planned_then"),
        F.count_if(done).alias("done_now"),
        F.count_if(planned).alias("planned_now"),
        F.count_if(~F.coalesce(early, F.lit(False))).alias("late_rows"),
    )
    runs = periods.where(F.col("period") == "day").select("run_date", F.col("start_date").alias("visit_day"))
    joined = runs.join(per_day, "visit_day", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return joined.select(
        "run_date",
        F.col("visit_day").alias("reference_date"),
        z("done_then").alias("done_then"),
        z("planned_then").alias("planned_then"),
        adherence_pct(z("done_then"), z("planned_then")).alias("pct_then"),
        z("done_now").alias("done_now"),
        z("planned_now").alias("planned_now"),
        adherence_pct(z("done_now"), z("planned_now")).alias("pct_now"),
        z("late_rows").alias("late_rows"),
    )
