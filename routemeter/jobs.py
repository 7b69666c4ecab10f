"""Jobs: one function per query, each reading the tables under ``tables_dir``.

Every job takes ``(spark, tables_dir)`` and optional parameters (run date,
ranges, names, settings) and returns a DataFrame; the jobs that land data write
under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routemeter.functions.calendar import is_monday
from routemeter.operators.periods import as_date, date_range, run_dates_between
from routemeter.operators.visits import eligible_visits as eligible_rows
from routemeter.plans import adherence, area_periods, audits, delivery, follow_up, forecast, history, levels, outbox, period_summaries, reports, roster, scorecards, units, workers
from routemeter.plans.inputs import Inputs, Scope, scope_between, scope_of
from routemeter.settings import (
    DEFAULT_FIRST_RUN_DATE,
    DEFAULT_LAST_RUN_DATE,
    DEFAULT_RUN_DATE,
    DEFAULT_SETTINGS,
    Settings,
)
from routemeter.sources import stored_counts
from routemeter.sources.current_visits import merge_visits, read_current
from routemeter.sources.landing import land_visits, read_landed
from routemeter.sources.schemas import LANDED_VISITS
from routemeter.sources.storage import new_folder, read_if_written
from routemeter.sources.tables import Tables, load_tables
from routemeter.streaming import delivery_status, store_alerts
from routemeter.streaming.day_adherence import DAY_ADHERENCE, day_area_counts, start_day_adherence
from routemeter.streaming.ingest import start_ingest, visit_stream
from routemeter.wording import ReportOptions

Day = date | str
M = ["done", "planned", "adherence_pct"]
SCORE = ["short_pct", "month_pct", "short_text", "month_text", "position"]


def _inputs(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings,
    first: Day | None = None,
    last: Day | None = None,
    materialize: bool = False,
) -> Inputs:
    tables = load_tables(spark, tables_dir)
    if first is None:
        scope = Scope(run_dates_between(spark, DEFAULT_RUN_DATE, DEFAULT_RUN_DATE))
    else:
        scope = scope_between(spark, first, last)
    return Inputs(tables, scope, settings, materialize)


def _whole(spark: SparkSession, tables_dir: str, settings: Settings) -> Inputs:
    """Inputs over the whole visit table: no visit-day range is applied (the
    run dates, unused by whole-table views, are the default one)."""
    return _inputs(spark, tables_dir, settings)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


# Row-level and whole-table views -------------------------------------------------


def eligible_visits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Visit rows that count towards adherence, with visit_day, is_done and is_planned."""
    t = _tables(spark, tables_dir)
    return eligible_rows(t.visits, t.holidays, settings)


def store_codes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Customer code parsed from every distinct store text."""
    return audits.store_codes(_tables(spark, tables_dir).visits, settings)


def daily_worker_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Done and planned per visit day, leader and worker: the additive base."""
    return history.daily_worker_counts(_whole(spark, tables_dir, settings))


def daily_customer_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Done and planned per visit day and parsed customer code."""
    return history.daily_customer_counts(_whole(spark, tables_dir, settings))


def overall_daily_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Company-wide adherence of every visit day."""
    return history.overall_daily(_whole(spark, tables_dir, settings))


def area_month_adherence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adherence of every area in every calendar month."""
    return history.area_months(_whole(spark, tables_dir, settings))


def leader_month_adherence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adherence of every leader's own team, by the leader's area, in every calendar month."""
    return history.leader_months(_whole(spark, tables_dir, settings))


def worker_month_adherence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adherence of every worker within each area in every calendar month."""
    return history.area_worker_months(_whole(spark, tables_dir, settings))


def approx_active_workers(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct named workers per area and calendar month."""
    return history.active_workers(_whole(spark, tables_dir, settings))


# One run date ----------------------------------------------------------------------


def _one(spark: SparkSession, tables_dir: str, run_date: Day, settings: Settings, materialize: bool = False) -> Inputs:
    return _inputs(spark, tables_dir, settings, run_date, run_date, materialize)


def overall_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Company-wide figures for the day, week and month of a run date."""
    o = adherence.overall(_one(spark, tables_dir, run_date, settings))
    return o.select("period", "start_date", "end_date", *M)


def area_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every area's figures for the day, week and month of a run date."""
    a = adherence.with_area_position(adherence.by_area(_one(spark, tables_dir, run_date, settings)))
    return a.select("period", "area", *M, "position")


def single_area_adherence(
    spark: SparkSession,
    tables_dir: str,
    area: str = "Grandes Redes",
    run_date: Day = DEFAULT_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One area over all its leaders, for the day and month of a run date."""
    a = adherence.single_area(_one(spark, tables_dir, run_date, settings), area)
    return a.select("period", "area", *M)


def leader_adherence(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    leader: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Each leader's team, split by the leader's area, for day, week and month."""
    a = adherence.by_leader_area(_one(spark, tables_dir, run_date, settings), leader=leader)
    return a.select("period", "leader", "area", *M)


def leader_worker_adherence(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    leader: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Each worker under each leader (or one leader), day and month, without area mapping."""
    a = adherence.by_leader_worker(_one(spark, tables_dir, run_date, settings))
    if leader is not None:
        a = a.where(F.col("leader") == F.lit(leader))
    return a.select("period", "leader", "worker", *M)


def area_worker_adherence(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    area: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Each worker within each area (or one area), merged across the area's leaders,
    day and month."""
    a = adherence.by_area_worker(_one(spark, tables_dir, run_date, settings))
    if area is not None:
        a = a.where(F.col("area") == F.lit(area))
    return a.select("period", "area", "worker", *M)


def low_adherence_workers(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Workers in the red band of the month figure within their area."""
    a = adherence.by_area_worker(_one(spark, tables_dir, run_date, settings), ("month",))
    red = a.where(F.col("worker").isNotNull() & (F.col("planned") > 0) & (F.col("adherence_pct") < 70))
    return red.select("area", "worker", *M)


def workers_in_several_areas(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Workers counted in two or more areas in the month of a run date."""
    a = adherence.by_area_worker(_one(spark, tables_dir, run_date, settings), ("month",))
    per_worker = a.where(F.col("worker").isNotNull()).groupBy("worker").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.array_sort(F.collect_list("area")).alias("areas"),
        F.sum("planned").alias("planned"),
    )
    return per_worker.where(F.col("n_areas") >= 2).select(
        "worker", F.col("n_areas").cast("long"), "areas", F.col("planned").cast("long")
    )


def worker_adherence_quantiles(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of month worker adherence per area."""
    a = adherence.by_area_worker(_one(spark, tables_dir, run_date, settings), ("month",))
    pct = F.col("adherence_pct").cast("double")
    q = a.where(F.col("worker").isNotNull() & pct.isNotNull()).groupBy("area").agg(
        F.count(F.lit(1)).alias("n_workers"),
        F.percentile_approx(pct, [0.1, 0.5, 0.9], 10_000).alias("q"),
    )
    return q.select(
        "area",
        F.col("n_workers").cast("long"),
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def key_unit_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Key groups and key chains together, for day, week and month."""
    u = units.with_unit_position(units.key_units(_one(spark, tables_dir, run_date, settings)))
    return u.select("period", "unit", *M, "position")


def key_group_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Key economic groups only, for the week and month, as the board sees them."""
    u = units.key_units(_one(spark, tables_dir, run_date, settings), ("week", "month"), use_chains=False)
    return u.select("period", "unit", *M)


def key_chain_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Key retail chains only, for day, week and month."""
    u = units.key_units(_one(spark, tables_dir, run_date, settings), use_groups=False)
    return u.select("period", "unit", *M)


def group_adherence_all(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Month figures of every economic group."""
    return units.all_groups(_one(spark, tables_dir, run_date, settings)).select("group_name", *M)


def chain_adherence_all(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Month figures of every retail chain name."""
    return units.all_chains(_one(spark, tables_dir, run_date, settings)).select("chain_name", *M)


def customer_adherence(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Month figures of every parsed customer code."""
    return units.by_customer(_one(spark, tables_dir, run_date, settings)).select("customer_code", *M)


def area_scorecard(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The general leader's area scorecard: reference day against month."""
    return scorecards.area_scorecard(_one(spark, tables_dir, run_date, settings)).select("area", *SCORE)


def board_area_scorecard(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The board's area scorecard: week against month."""
    return scorecards.area_scorecard(_one(spark, tables_dir, run_date, settings), "week").select("area", *SCORE)


def unit_scorecard(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Key groups and chains, reference day against month, in name order."""
    return scorecards.unit_scorecard(_one(spark, tables_dir, run_date, settings)).select("unit", *SCORE)


def board_unit_scorecard(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Key groups, week against month, in name order."""
    inp = _one(spark, tables_dir, run_date, settings)
    return scorecards.unit_scorecard(inp, "week", use_chains=False).select("unit", *SCORE)


def worker_scorecard(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Workers with planned visits on the reference day, alphabetical per area."""
    w = scorecards.worker_scorecard(_one(spark, tables_dir, run_date, settings))
    return w.select("area", "worker", *SCORE)


def general_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """The general leader's daily text. ``options`` switch sections off and change titles."""
    return reports.general_report(_one(spark, tables_dir, run_date, settings, materialize=True), options)


def area_reports(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One daily text per area with named workers."""
    return reports.area_reports(_one(spark, tables_dir, run_date, settings, materialize=True))


def board_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """The Monday board text (no row on other days). ``options`` switch sections off and change titles."""
    return reports.board_report(_one(spark, tables_dir, run_date, settings, materialize=True), options).where(is_monday(F.col("run_date")))


#: Key customers only, with the month named as a running total.
KEY_CUSTOMERS_ONLY = ReportOptions(areas=False, units_title="🏪 Clientes-chave", month_title="Acumulado")


def tailored_general_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
    options: ReportOptions = KEY_CUSTOMERS_ONLY,
) -> DataFrame:
    """The general leader's text cut down to the key customers, in other words."""
    return general_report(spark, tables_dir, run_date, settings, options)


def leader_phone_e164(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every leader phone in international form."""
    return roster.leader_phones_e164(_tables(spark, tables_dir).leader_phones, settings)


def leader_roster(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct leaders with area, phone, role and normalised phone."""
    t = _tables(spark, tables_dir)
    return roster.leader_roster(t.leader_areas, t.leader_phones, settings)


def leaders_without_phone(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Roster rows that cannot be reached: no usable phone number."""
    r = leader_roster(spark, tables_dir, settings)
    return r.where(F.col("phone_e164") == "").select("leader", "area", "phone", "role")


def recipients(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Who receives a report on a run date."""
    r = roster.recipients(_one(spark, tables_dir, run_date, settings))
    return r.select("kind", "recipient", "area", "phone")


def skipped_area_leaders(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Area leaders left without a report because their area has no named worker."""
    r = roster.skipped_area_leaders(_one(spark, tables_dir, run_date, settings))
    return r.select("recipient", "area", "phone")


# Outbox and delivery ----------------------------------------------------------------


def build_outbox(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    board_only: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
    test_phone: str | None = None,
) -> DataFrame:
    """The outbox of one run date, not written; with ``test_phone`` every item
    goes to that phone instead of the recipient's."""
    return outbox.outbox(_one(spark, tables_dir, run_date, settings, materialize=True), board_only, test_phone)


def daily_outbox(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    outbox_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    test_phone: str | None = None,
) -> DataFrame:
    """The daily run: build the outbox of a run date, write it as that date's
    partition of ``outbox_dir`` (a fresh folder under the shared folder when not
    given) and return the written partition. ``test_phone`` redirects every item."""
    path = outbox_dir or new_folder(spark, "outbox")
    outbox.write_runs(_one(spark, tables_dir, run_date, settings, materialize=True), path, test_phone)
    day = F.lit(as_date(run_date))
    return _read_written(spark, path).where(F.col("run_date") == day)


def _read_written(spark: SparkSession, path: str) -> DataFrame:
    return _read_if_written(spark, path, outbox.OUTBOX).where("seq is not null")


def _read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or a typed empty one if nothing was ever written there."""
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def outbox_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    outbox_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    chunk_days: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Recompute the outbox of every run date in ``[first, last]`` and write one
    partition per run date, replacing only those dates. Returns the written range.

    By default the range is one job: a stop commits nothing and a rerun rewrites
    the same partitions. With ``chunk_days`` each chunk of run dates is its own
    job and commits on its own; with ``resume`` a rerun skips the run dates that
    already have a partition, so it completes the range where it stopped."""
    path = outbox_dir or new_folder(spark, "outbox")
    lo, hi = date_range(first, last)
    done = _written_dates(spark, path) if resume else set()
    for start, end in _chunks(lo, hi, chunk_days):
        if resume and all(d in done or d.weekday() == 6 for d in _days(start, end)):
            continue
        outbox.write_runs(_inputs(spark, tables_dir, settings, start, end, materialize=True), path)
    return _read_written(spark, path).where(F.col("run_date").between(F.lit(lo), F.lit(hi)))


def _days(start: date, end: date) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def _chunks(lo: date, hi: date, size: int | None) -> list[tuple[date, date]]:
    if not size:
        return [(lo, hi)]
    days = _days(lo, hi)
    return [(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]


def _written_dates(spark: SparkSession, path: str) -> set[date]:
    """Run dates that already have a partition under ``path`` (one row per date)."""
    written = _read_written(spark, path).select("run_date").distinct()
    return {r.run_date for r in written.collect()}


def board_only_outbox(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay of a run date for the board alone (no rows but on Mondays)."""
    return build_outbox(spark, tables_dir, run_date, board_only=True, settings=settings)


def outbox_preview(
    spark: SparkSession,
    tables_dir: str,
    run_date: Day = DEFAULT_RUN_DATE,
    test_phone: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Dry run: every message part redirected to a test phone and cut for reading."""
    box = build_outbox(spark, tables_dir, run_date, settings=settings)
    return outbox.preview(box, test_phone or settings.test_phone, settings.preview_chars)


def _sent_items(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The outbox of every receipt date, the receipts, and those dates.

    With ``outbox_dir`` it is the outbox as written before sending. Without, it is
    rebuilt once from today's tables, where a changed roster may number items anew."""
    receipts, dates = _receipts(spark, tables_dir)
    if outbox_dir is None:
        return _read_written(spark, _rebuilt_outbox(spark, tables_dir, settings)), receipts, dates
    # there are few dates, and the messages needn't be shuffled to find theirs
    return _read_written(spark, outbox_dir).join(F.broadcast(dates), "run_date", "left_semi"), receipts, dates


def _receipts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivery receipts and their run dates."""
    receipts = _tables(spark, tables_dir).delivery_receipts
    return receipts, receipts.select("run_date").where(F.col("run_date").isNotNull()).distinct()


def _rebuilt_outbox(spark: SparkSession, tables_dir: str, settings: Settings) -> str:
    """A fresh folder with the outbox of every receipt date, built from today's tables."""
    _, dates = _receipts(spark, tables_dir)
    path = new_folder(spark, "outbox")
    outbox.write_runs(Inputs(_tables(spark, tables_dir), scope_of(dates), settings, materialize=True), path)
    return path


def item_delivery_status(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per outbox item of every receipt date: sent, failed or unconfirmed."""
    box, receipts, _ = _sent_items(spark, tables_dir, outbox_dir, settings)
    return delivery.item_status(box, receipts)


def delivery_summary(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per receipt date: recipients in the outbox, fully sent and failed."""
    box, receipts, dates = _sent_items(spark, tables_dir, outbox_dir, settings)
    return delivery.summary(delivery.item_status(box, receipts), dates)


def part_delivery_status(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per message part of every receipt date: received, ok, and whether it was
    attempted (no earlier part of its item failed)."""
    box, receipts, _ = _sent_items(spark, tables_dir, outbox_dir, settings)
    return delivery.part_status(box, receipts)


def resend_outbox(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per receipt date, the failed and unconfirmed items as a renumbered outbox."""
    box, receipts, _ = _sent_items(spark, tables_dir, outbox_dir, settings)
    return delivery.resend_items(box, delivery.item_status(box, receipts))


def recipient_reach(
    spark: SparkSession, tables_dir: str, outbox_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per recipient over all receipt dates: how often the report arrived, when it last
    did, and for how many runs in a row it has been missing."""
    return delivery.reach(item_delivery_status(spark, tables_dir, outbox_dir, settings))


# Ranges of run dates ------------------------------------------------------------------


def area_adherence_history(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Month-to-date area figures as each run date in a range reported them."""
    a = adherence.by_area(_inputs(spark, tables_dir, settings, first, last), ("month",))
    return a.select("run_date", "area", *M)


def area_scorecard_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The general leader's area scorecard for every sending day in a range."""
    return scorecards.area_scorecard(_inputs(spark, tables_dir, settings, first, last)).select(
        "run_date", "area", *SCORE
    )


def key_unit_history(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Month-to-date key unit figures as each run date in a range reported them."""
    u = units.key_units(_inputs(spark, tables_dir, settings, first, last), ("month",))
    return u.select("run_date", "unit", *M)


def weekly_board_history(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Company-wide week and month figures of every Monday board report in a range."""
    o = adherence.overall(_inputs(spark, tables_dir, settings, first, last), ("week", "month")).where(
        is_monday(F.col("run_date"))
    )
    week = o.where(F.col("period") == "week").select(
        "run_date",
        F.col("label").alias("week_label"),
        F.col("done").alias("week_done"),
        F.col("planned").alias("week_planned"),
        F.col("adherence_pct").alias("week_pct"),
    )
    month = o.where(F.col("period") == "month").select("run_date", F.col("adherence_pct").alias("month_pct"))
    return week.join(month, "run_date")


def late_row_impact(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reference-day figures as known at run time against now, per run date."""
    inp = _inputs(spark, tables_dir, settings, first, last)
    t = inp.tables
    return audits.late_row_impact(t.visits, t.holidays, inp.periods(("day",)), settings, inp.scope.bounds)


def reference_day_forecast(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Where each reference day's counts will settle once late visits have arrived, forecast
    from what its run knew, next to the reported and the present counts."""
    t = _tables(spark, tables_dir)
    growth = forecast.growth_by_run(t.visits, t.holidays, *date_range(first, last), settings)
    return forecast.reference_day_forecast(late_row_impact(spark, tables_dir, first, last, settings), growth)


#: The 28 days that end with each date from 28 September to 30 November 2026.
ROLLING_WEEKS = tuple((date(2026, 9, 1) + timedelta(days=i), date(2026, 9, 29) + timedelta(days=i)) for i in range(64))


def any_period_summary(
    spark: SparkSession,
    tables_dir: str,
    periods: Iterable[tuple[Day, Day]] = ROLLING_WEEKS,
    summary_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Adherence and active workers of every area in each of some periods, given as first day
    and the day after the last. ``summary_dir`` holds summaries written by an earlier
    ``store_period_summaries``; no visits are read then. Without it they are written first."""
    path = summary_dir or store_period_summaries(spark, tables_dir, settings=settings)
    asked = spark.createDataFrame([(as_date(a), as_date(b)) for a, b in periods], "start_date date, end_date date")
    return period_summaries.period_figures(period_summaries.read_summaries(spark, path), asked)


def store_period_summaries(
    spark: SparkSession, tables_dir: str, summary_dir: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Write the summaries that answer ``any_period_summary``, and return their folder."""
    path = summary_dir or new_folder(spark, "period-summaries")
    period_summaries.block_summaries(_whole(spark, tables_dir, settings)).write.mode("overwrite").parquet(path)
    return path


def area_restatement(
    spark: SparkSession,
    tables_dir: str,
    first: Day = DEFAULT_FIRST_RUN_DATE,
    last: Day = DEFAULT_LAST_RUN_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Month-to-date area figures as known at each run and as known now, each visit under
    the area that its leader had on its day."""
    return area_periods.area_restatement(_inputs(spark, tables_dir, settings, first, last))


def adherence_change_drivers(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """By how many percentage points each leader's team moved the company-wide adherence
    from one calendar month to the next."""
    return follow_up.change_drivers(_whole(spark, tables_dir, settings))


def area_adherence_shifts(
    spark: SparkSession, tables_dir: str, least_score: float = levels.LEAST_SCORE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each area's history cut into stretches of steady adherence."""
    return levels.adherence_shifts(_whole(spark, tables_dir, settings), least_score)


def worker_bad_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each worker's longest run of consecutive working days in the red band."""
    return workers.bad_runs(_whole(spark, tables_dir, settings))


def fair_worker_ranking(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each area's workers ranked by month-to-date adherence, few visits counting little."""
    return workers.fair_ranking(_one(spark, tables_dir, run_date, settings)).drop("run_date")


def checkin_bursts(
    spark: SparkSession,
    tables_dir: str,
    minutes: int = workers.BURST_MINUTES,
    customers: int = workers.BURST_CUSTOMERS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Workers who checked in as done at several customers within minutes."""
    return workers.checkin_bursts(_whole(spark, tables_dir, settings), minutes, customers)


def missed_stores(
    spark: SparkSession, tables_dir: str, run_date: Day = DEFAULT_RUN_DATE, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Customers whose planned visits were all missed since their last done visit."""
    t = _tables(spark, tables_dir)
    return follow_up.missed_stores(t.visits, t.holidays, as_date(run_date), settings)


# Data quality -----------------------------------------------------------------------


def unmapped_leaders(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Visit leaders with no area row."""
    t = _tables(spark, tables_dir)
    return audits.unmapped_leaders(t.visits, t.leader_areas, settings)


def leader_name_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each visit leader without an area row, the mapped names it most likely means."""
    t = _tables(spark, tables_dir)
    return follow_up.name_repairs(t.visits, t.leader_areas)


def unparsed_store_codes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Store texts with no usable customer code, with their visit counts."""
    return audits.unparsed_store_codes(_tables(spark, tables_dir).visits, settings)


def unknown_customer_codes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Parsed customer codes in neither the group nor the chain mapping."""
    t = _tables(spark, tables_dir)
    return audits.unknown_customer_codes(t.visits, t.customer_groups, t.customer_chains, settings)


def repeated_visit_ids(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Visit ids on two or more rows: exact replays and re-sent versions."""
    return audits.repeated_visit_ids(_tables(spark, tables_dir).visits, settings)


def holiday_visits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Visits on holidays, left out of adherence, per holiday."""
    t = _tables(spark, tables_dir)
    return audits.holiday_visits(t.visits, t.holidays, settings)


def leaders_in_several_areas(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Leaders mapped to more than one area label."""
    return audits.leaders_in_several_areas(_tables(spark, tables_dir).leader_areas, settings)


def customers_in_several_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes with two or more group rows or chain rows."""
    t = _tables(spark, tables_dir)
    return audits.customers_in_several_groups(t.customer_groups, t.customer_chains)


def off_route_values(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every off-route spelling, whether it is on route, and its row count."""
    return audits.off_route_values(_tables(spark, tables_dir).visits, settings)


def checkin_type_profile(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every check-in type spelling, whether it counts as done, and its counts."""
    return audits.checkin_type_profile(_tables(spark, tables_dir).visits, settings)


def daily_visit_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per visit day, how the raw rows reduce to the rows that count."""
    t = _tables(spark, tables_dir)
    return audits.daily_visit_audit(t.visits, t.holidays, settings)


# Landing and streaming ----------------------------------------------------------------


def visits_load(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land the raw visit table partitioned by visit day and return the landed table."""
    path = table_dir or new_folder(spark, "visits")
    land_visits(_tables(spark, tables_dir).visits, path)
    return read_landed(spark, path)


def visits_upsert(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
    batch: str = "all",
) -> DataFrame:
    """Merge the visits into the current-state table, which holds the newest version of
    every visit, and return it. Unusable rows go to the quarantine table's partition
    ``batch``. Both are fresh folders under the shared folder when not given."""
    path = table_dir or new_folder(spark, "current-visits")
    merge_visits(_tables(spark, tables_dir).visits, path, quarantine_dir or new_folder(spark, "unusable-visits"), batch)
    return read_current(spark, path)


def daily_counts_update(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    batch: str = "all",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bring the stored daily counts per leader and worker up to date with a batch of newly
    synced visits, and return them. Only the days that the batch changes are rewritten, and a
    ``batch`` counts once, however often it is applied. The state is a fresh folder under the
    shared folder when none is given."""
    t = _tables(spark, tables_dir)
    path = state_dir or new_folder(spark, "daily-counts")
    stored_counts.apply_batch(t.visits, path, batch, t.holidays, settings)
    return stored_counts.read_counts(spark, path)


#: The day on which today's area mapping took effect, when none is given.
DEFAULT_EFFECTIVE_DATE = date(2026, 12, 1)


def leader_area_periods_update(
    spark: SparkSession, tables_dir: str, effective: Day = DEFAULT_EFFECTIVE_DATE, history_dir: str | None = None
) -> DataFrame:
    """Bring the dated history of leaders' areas up to date with today's mapping, as a new
    version under ``history_dir``, and return it. The first run there starts from the
    ``leader_area_periods`` table, later runs from the version before."""
    t = _tables(spark, tables_dir)
    path = history_dir or new_folder(spark, "leader-area-periods")
    stored, version = area_periods.read_periods(spark, path)
    stored = t.leader_area_periods if stored is None else stored
    area_periods.write_periods(area_periods.updated_periods(stored, t.leader_areas, as_date(effective)), path, version + 1)
    updated, _ = area_periods.read_periods(spark, path)
    return stored if updated is None else updated


def _files(tables_dir: str, table: str) -> str:
    """A pattern for a table, since a stream reads a pattern alike whether it matches one
    file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _visit_files(tables_dir: str) -> str:
    return _files(tables_dir, "visits")


#: Most source files that one micro-batch of the ingest takes.
INGEST_FILES = 64


def streaming_visit_ingest(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the visit files into the day-partitioned table until drained, then
    return the table."""
    path = table_dir or new_folder(spark, "visits-stream")
    ckpt = checkpoint or new_folder(spark, "visits-stream-checkpoint")
    stream = visit_stream(spark, _visit_files(tables_dir), INGEST_FILES)
    start_ingest(stream, path, ckpt).awaitTermination()
    return _read_if_written(spark, path, LANDED_VISITS)


def streaming_day_adherence(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    checkpoint: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream the visit files into the live (visit_day, area) results table until
    drained, then return the table."""
    t = _tables(spark, tables_dir)
    path = results_dir or new_folder(spark, "day-adherence")
    ckpt = checkpoint or new_folder(spark, "day-adherence-checkpoint")
    stream = visit_stream(spark, _visit_files(tables_dir))
    counts = day_area_counts(stream, t.holidays, t.leader_areas, settings)
    start_day_adherence(counts, path, ckpt).awaitTermination()
    return _read_if_written(spark, path, DAY_ADHERENCE)


def live_delivery_status(
    spark: SparkSession,
    tables_dir: str,
    outbox_dir: str | None = None,
    results_dir: str | None = None,
    checkpoint: str | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream the outbox and the receipts into the live status table until both are drained,
    then return every item's status as of ``now`` (by default, after all deadlines).

    ``outbox_dir`` is what the daily run wrote; without it, the outbox of every receipt date is
    rebuilt and written first."""
    if outbox_dir is None:
        outbox_dir = _rebuilt_outbox(spark, tables_dir, settings)
    path = results_dir or new_folder(spark, "delivery-status")
    receipts = delivery_status.receipt_stream(spark, _files(tables_dir, "delivery_receipts"))
    totals = delivery_status.item_totals(delivery_status.outbox_stream(spark, outbox_dir), receipts)
    delivery_status.start_delivery_status(totals, path, checkpoint or new_folder(spark, "delivery-status-checkpoint")).awaitTermination()
    return delivery_status.read_status(spark, path, now)


def missed_store_alerts(
    spark: SparkSession,
    tables_dir: str,
    least_days: int = store_alerts.LEAST_DAYS,
    results_dir: str | None = None,
    checkpoint: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream the visit files into the live table of missed customers until drained, then
    return it: one alert per run of at least ``least_days`` missed days."""
    t = _tables(spark, tables_dir)
    path = results_dir or new_folder(spark, "store-alerts")
    days = store_alerts.customer_days(visit_stream(spark, _visit_files(tables_dir)), t.holidays, settings)
    store_alerts.start_store_alerts(days, path, checkpoint or new_folder(spark, "store-alerts-checkpoint"), least_days).awaitTermination()
    return store_alerts.read_alerts(spark, path)
