"""Visit rows that count, and their additive daily counts.

Every period figure is a sum of daily counts, so the fact table is reduced to
one row per visit day and grouping key before any dimension or period is
joined. Partial aggregation runs before the shuffle, which absorbs hot keys
(a large team, the unknown-customer code) and keeps later joins small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemeter.functions.codes import customer_code
from routemeter.functions.predicates import done_count, is_done, on_route, planned_count
from routemeter.settings import Settings

Bounds = tuple[date, date]


def in_bounds(visits: DataFrame, bounds: Bounds | None) -> DataFrame:
    """Keep visits with ``first <= visit_ts < last``; the literal range reaches the
    Parquet scan as a pushed filter. On the landed table, partitioned by
    ``visit_day``, the same range on the day prunes whole day folders."""
    if bounds is None:
        return visits
    lo, hi = bounds
    ts = F.col("visit_ts")
    kept = visits.where((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))
    if "visit_day" in visits.columns:
        kept = kept.where((F.col("visit_day") >= F.lit(lo)) & (F.col("visit_day") < F.lit(hi)))
    return kept


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates, so a date listed twice never multiplies rows."""
    return holidays.select(F.col("holiday").alias("visit_day")).where(F.col("visit_day").isNotNull()).distinct()


def without_holidays(
    df: DataFrame, holidays: DataFrame, settings: Settings, days: DataFrame | None = None
) -> DataFrame:
    """Anti-join on ``visit_day`` against the holiday calendar (``days`` is a
    prepared ``holiday_days``)."""
    days = holiday_days(holidays) if days is None else days
    return df.join(days, "visit_day", "left_anti")


def on_route_visits(visits: DataFrame, settings: Settings, bounds: Bounds | None = None) -> DataFrame:
    """Visits with a timestamp that are on route, with their ``visit_day``."""
    v = in_bounds(visits, bounds)
    v = v.where(F.col("visit_ts").isNotNull() & on_route(F.col("off_route"), settings))
    return v.withColumn("visit_day", F.to_date("visit_ts"))


def eligible_visits(
    visits: DataFrame, holidays: DataFrame, settings: Settings, bounds: Bounds | None = None
) -> DataFrame:
    """Row-level eligible visits, every source column kept, with done and planned flags."""
    v = without_holidays(on_route_visits(visits, settings, bounds), holidays, settings)
    return v.select(
        "visit_id",
        "visit_ts",
        "visit_day",
        "checkin_type",
        "off_route",
        "worker",
        "leader",
        "point_of_sale",
        "synced_at",
        is_done(F.col("checkin_type"), settings).alias("is_done"),
        F.col("visit_id").isNotNull().alias("is_planned"),
    )


def daily_counts(
    visits: DataFrame,
    holidays: DataFrame,
    settings: Settings,
    keys: dict[str, Column] | None = None,
    bounds: Bounds | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Done and planned per ``visit_day`` and the given keys, over eligible rows.

    Holidays are removed after the aggregation: they are a property of the day,
    so the anti-join probes one row per day and key instead of one per visit.
    """
    keys = keys or {}
    v = on_route_visits(visits, settings, bounds)
    grouped = v.groupBy("visit_day", *[c.alias(k) for k, c in keys.items()]).agg(
        done_count(F.col("checkin_type"), settings).alias("done"),
        planned_count(F.col("visit_id")).alias("planned"),
    )
    return without_holidays(grouped, holidays, settings, days)


def daily_team_counts(
    visits: DataFrame,
    holidays: DataFrame,
    settings: Settings,
    bounds: Bounds | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Daily counts by leader and worker as stored; names are cleaned after this
    reduction, on far fewer rows than the fact table."""
    return daily_counts(
        visits, holidays, settings, {"leader": F.col("leader"), "worker": F.col("worker")}, bounds, days
    )


def daily_store_counts(
    visits: DataFrame,
    holidays: DataFrame,
    settings: Settings,
    bounds: Bounds | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Daily counts by the customer code parsed from the store text."""
    code = customer_code(F.col("point_of_sale"), settings)
    return daily_counts(visits, holidays, settings, {"customer_code": code}, bounds, days)


TEAM_KEYS = ["leader", "worker"]
STORE_KEYS = ["customer_code"]


def daily_team_and_store_counts(
    visits: DataFrame,
    holidays: DataFrame,
    settings: Settings,
    bounds: Bounds | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Both daily bases from one scan of the visits, as grouping sets.

    Rows carry ``base``: 'team' rows are keyed by (visit_day, leader, worker),
    'store' rows by (visit_day, customer_code). A job that needs both reads the
    fact table once instead of twice; the rows are doubled only in memory,
    before the map-side partial aggregation."""
    v = on_route_visits(visits, settings, bounds).select(
        "visit_day",
        "leader",
        "worker",
        customer_code(F.col("point_of_sale"), settings).alias("customer_code"),
        "checkin_type",
        "visit_id",
    )
    sets = [["visit_day", *TEAM_KEYS], ["visit_day", *STORE_KEYS]]
    grouped = v.groupingSets(sets, "visit_day", *TEAM_KEYS, *STORE_KEYS).agg(
        F.grouping("customer_code").alias("is_team"),
        done_count(F.col("checkin_type"), settings).alias("done"),
        planned_count(F.col("visit_id")).alias("planned"),
    )
    labelled = grouped.select(
        F.when(F.col("is_team") == 1, F.lit("team")).otherwise(F.lit("store")).alias("base"),
        "visit_day",
        *TEAM_KEYS,
        *STORE_KEYS,
        "done",
        "planned",
    )
    return without_holidays(labelled, holidays, settings, days)
