"""Laws over the test tables: backfills equal single runs, writes are idempotent,
extra off-route or holiday rows change nothing, approximations stay in bounds,
and delivery counts equal a brute-force count."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from routemeter import jobs
from routemeter.operators.visits import eligible_visits
from routemeter.plans import history
from routemeter.plans.inputs import Inputs, Scope
from routemeter.operators.periods import run_dates_between
from routemeter.settings import Settings
from routemeter.sources.tables import Tables, load_tables

from compare import as_bag


def _bag(df, drop=()):
    return as_bag(df.drop(*drop).collect())


def test_history_equals_single_runs(spark, sf001):
    hist = jobs.area_adherence_history(spark, sf001, "2026-10-31", "2026-11-03")
    for d in ["2026-10-31", "2026-11-02", "2026-11-03"]:
        one = jobs.area_adherence(spark, sf001, d).where(F.col("period") == "month").drop("period", "position")
        day = hist.where(F.col("run_date") == F.lit(date.fromisoformat(d))).drop("run_date")
        assert _bag(day) == _bag(one), d
    assert hist.where(F.col("run_date") == F.lit(date(2026, 11, 1))).count() == 0


def test_scorecard_backfill_equals_single_runs(spark, sf001):
    back = jobs.area_scorecard_backfill(spark, sf001, "2026-11-20", "2026-11-23")
    for d in ["2026-11-20", "2026-11-21", "2026-11-23"]:
        one = jobs.area_scorecard(spark, sf001, d)
        day = back.where(F.col("run_date") == F.lit(date.fromisoformat(d))).drop("run_date")
        assert _bag(day) == _bag(one), d


def test_board_only_outbox_is_the_renumbered_board_items(spark, sf001):
    full = jobs.build_outbox(spark, sf001, "2026-11-23").where(F.col("kind") == "diretoria")
    board = jobs.board_only_outbox(spark, sf001, "2026-11-23")
    strip = ("seq", "ends_phone_run")
    assert _bag(board, strip) == _bag(full, strip)
    assert jobs.board_only_outbox(spark, sf001, "2026-11-24").count() == 0


def test_outbox_preview_cuts_long_parts(spark, sf001):
    rows = jobs.outbox_preview(spark, sf001).collect()
    assert rows and all(r.phone == "+5500900000000" for r in rows)
    for r in rows:
        assert len(r.preview) == (r.n_chars if r.n_chars <= 400 else 403)


def _with_extra_rows(spark, tables: Tables) -> Tables:
    v = tables.visits
    off = v.withColumn("off_route", F.lit("Sim"))
    holiday = v.withColumn("visit_ts", F.lit("2026-11-20 10:00:00").cast("timestamp_ntz"))
    return tables.replace(visits=v.unionByName(off).unionByName(holiday))


def test_off_route_and_holiday_rows_change_nothing(spark, sf001):
    tables = load_tables(spark, sf001)
    noisy = _with_extra_rows(spark, tables)
    s = Settings()
    assert _bag(eligible_visits(noisy.visits, noisy.holidays, s)) == _bag(eligible_visits(tables.visits, tables.holidays, s))
    scope = Scope(run_dates_between(spark, "2026-11-23", "2026-11-23"))
    a = history.daily_worker_counts(Inputs(tables, scope, s))
    b = history.daily_worker_counts(Inputs(noisy, scope, s))
    assert _bag(a) == _bag(b)


def test_repartitioning_changes_nothing(spark, sf001):
    tables = load_tables(spark, sf001)
    shuffled = tables.replace(visits=tables.visits.repartition(13, "worker"))
    scope = Scope(run_dates_between(spark, "2026-11-23", "2026-11-23"))
    s = Settings()
    assert _bag(history.daily_worker_counts(Inputs(shuffled, scope, s))) == _bag(
        history.daily_worker_counts(Inputs(tables, scope, s))
    )


def test_daily_bases_roll_up_to_period_figures(spark, sf001):
    daily = jobs.daily_worker_counts(spark, sf001)
    month = daily.where(F.col("visit_day").between(F.lit(date(2026, 11, 1)), F.lit(date(2026, 11, 22))))
    summed = month.groupBy("leader", "worker").agg(F.sum("done").alias("d"), F.sum("planned").alias("p"))
    lw = jobs.leader_worker_adherence(spark, sf001).where(F.col("period") == "month")
    assert _bag(summed) == _bag(lw.select("leader", "worker", "done", "planned"))


def test_approximate_workers_within_five_percent(spark, sf001):
    approx = {(r.month, r.area): r.workers for r in jobs.approx_active_workers(spark, sf001).collect()}
    exact_df = jobs.worker_month_adherence(spark, sf001).where(F.col("worker").isNotNull())
    exact = Counter((r.month, r.area) for r in exact_df.collect())
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_quantiles_within_rank_bound(spark, sf001):
    month = jobs.area_worker_adherence(spark, sf001).where(
        (F.col("period") == "month") & F.col("worker").isNotNull() & F.col("adherence_pct").isNotNull()
    )
    values: dict[str, list[float]] = {}
    for r in month.collect():
        values.setdefault(r.area, []).append(float(r.adherence_pct))
    rows = jobs.worker_adherence_quantiles(spark, sf001).collect()
    assert {r.area for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.area])
        n = len(vs)
        assert r.n_workers == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.area, q, got)


def test_delivery_matches_brute_force(spark, sf001):
    status = jobs.item_delivery_status(spark, sf001).collect()
    receipts = load_tables(spark, sf001).delivery_receipts.collect()
    dates = {r.run_date for r in receipts}
    marks: dict[tuple, set] = {}
    for r in receipts:
        marks.setdefault((r.run_date, r.seq, r.part_no), set()).add(r.ok)
    assert {s.run_date for s in status} <= dates
    for s in status:
        got = marks.get((s.run_date, s.seq, 1), set())
        want = "failed" if False in got else ("sent" if got else "unconfirmed")
        assert s.status == want, s
        assert s.first_failed_part == (1 if want == "failed" else None)
    summary = {r.run_date: (r.total, r.sent, r.failed) for r in jobs.delivery_summary(spark, sf001).collect()}
    assert set(summary) == dates
    for d in dates:
        items = [s for s in status if s.run_date == d]
        expect = (len(items), sum(s.status == "sent" for s in items), sum(s.status == "failed" for s in items))
        assert summary[d] == expect, d


def test_outbox_redirected_to_a_test_phone(spark, sf001):
    box = jobs.build_outbox(spark, sf001, "2026-11-23", test_phone="+5500900000000").collect()
    assert box and {r.phone for r in box} == {"+5500900000000"}
    last = max(r.seq for r in box)
    assert all(r.ends_phone_run == (r.seq == last) for r in box)


def test_landed_table_gives_the_same_figures_and_prunes_days(spark, sf001):
    from routemeter.plans import adherence
    from routemeter.plans.inputs import scope_between
    from routemeter.sources.landing import land_visits

    folder = tempfile.mkdtemp(prefix="landed-test-")
    land_visits(load_tables(spark, sf001).visits, folder)
    landed = load_tables(spark, sf001, landed_visits=folder)
    raw = load_tables(spark, sf001)
    for tables in (landed, raw):
        assert tables.visits.count() == raw.visits.count()
    a = adherence.by_area(Inputs(landed, scope_between(spark, "2026-11-23"), Settings()))
    b = adherence.by_area(Inputs(raw, scope_between(spark, "2026-11-23"), Settings()))
    assert _bag(a) == _bag(b)
    import re

    from test_plans import plan_text

    assert re.search(r"PartitionFilters: \[isnotnull\(visit_day#\d+\), \(visit_day#\d+ >= 2026-11-01\)", plan_text(a))


def test_resend_outbox_holds_exactly_the_unsent_items(spark, sf001):
    status = {(r.run_date, r.seq): r.status for r in jobs.item_delivery_status(spark, sf001).collect()}
    resend = jobs.resend_outbox(spark, sf001).collect()
    assert {(r.run_date, r.original_seq) for r in resend} == {k for k, v in status.items() if v != "sent"}
    by_date: dict = {}
    for r in resend:
        assert r.previous_status == status[(r.run_date, r.original_seq)]
        by_date.setdefault(r.run_date, []).append(r)
    for rows in by_date.values():
        rows.sort(key=lambda r: r.seq)
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
        assert [r.original_seq for r in rows] == sorted(r.original_seq for r in rows)
        for a, b in zip(rows, rows[1:]):
            assert a.ends_phone_run == (a.phone != b.phone)
        assert rows[-1].ends_phone_run


def test_chunked_backfill_resumes_after_a_stop(spark, sf001):
    whole = tempfile.mkdtemp(prefix="outbox-whole-")
    stopped = tempfile.mkdtemp(prefix="outbox-stopped-")
    expected = _bag(jobs.outbox_backfill(spark, sf001, "2026-11-18", "2026-11-25", outbox_dir=whole))
    # a run that stopped after its first chunk
    jobs.outbox_backfill(spark, sf001, "2026-11-18", "2026-11-20", outbox_dir=stopped, chunk_days=3)
    resumed = jobs.outbox_backfill(
        spark, sf001, "2026-11-18", "2026-11-25", outbox_dir=stopped, chunk_days=3, resume=True
    )
    assert _bag(resumed) == expected


def test_visits_load_round_trip_and_rerun_replaces(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landed-")
    visits = load_tables(spark, sf001).visits
    expected = _bag(visits.withColumn("visit_day", F.to_date("visit_ts")))
    assert _bag(jobs.visits_load(spark, sf001, table_dir=folder)) == expected
    assert _bag(jobs.visits_load(spark, sf001, table_dir=folder)) == expected


def test_areas_sum_to_the_total_when_each_leader_has_one_area(spark, sf001):
    from routemeter.plans import adherence
    from routemeter.plans.inputs import scope_between

    tables = load_tables(spark, sf001)
    leaders = tables.visits.select("leader").where(F.col("leader").isNotNull()).distinct()
    one_area = leaders.select("leader", F.concat(F.lit("Area "), (F.abs(F.hash("leader")) % 5).cast("string")).alias("area"))
    inp = Inputs(tables.replace(leader_areas=one_area), scope_between(spark, "2026-11-23"), Settings())
    areas = adherence.by_area(inp).groupBy("period").agg(F.sum("done").alias("d"), F.sum("planned").alias("p"))
    total = adherence.overall(inp).select("period", F.col("done").alias("d"), F.col("planned").alias("p"))
    assert _bag(areas) == _bag(total)
