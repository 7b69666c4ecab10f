"""Data-quality views on hand-made rows, and histories against single runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from routemeter import jobs
from routemeter.plans import audits
from routemeter.settings import DEFAULT_SETTINGS as S

from tables import D, make_tables, ts, visit

DAY, NEXT = "2026-11-02", "2026-11-03"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_leader_audits(spark):
    areas = [("L1", "Trad"), ("L1", " Trad "), ("L2", "Trad"), ("L2", None)]
    v = [visit(1, DAY), visit(2, DAY, leader="L1 "), visit(3, NEXT, leader="L1 "), visit(4, None, leader=None)]
    t = make_tables(spark, visits=v, leader_areas=areas)
    assert _rows(audits.unmapped_leaders(t.visits, t.leader_areas, S)) == [
        ("L1 ", 2, D(2026, 11, 2), D(2026, 11, 3)), (None, 1, None, None)
    ]
    assert _rows(audits.leaders_in_several_areas(t.leader_areas, S)) == [("L2", 2, ["Não Identificada", "Trad"])]


def test_customer_audits(spark):
    v = [visit(i, DAY, pos=p) for i, p in enumerate(["7-A", "007-B", "8-A", "9-A", "x", None, None])]
    t = make_tables(spark, visits=v, customer_groups=[(8, "G"), (8, "G")], customer_chains=[(9, 1), (9, None)])
    assert _rows(audits.unparsed_store_codes(t.visits, S)) == [("x", 1), (None, 2)]
    assert _rows(audits.unknown_customer_codes(t.visits, t.customer_groups, t.customer_chains, S)) == [(7, 2), (99999, 3)]
    assert _rows(audits.customers_in_several_groups(t.customer_groups, t.customer_chains)) == [
        (8, 2, 0, ["G"], []), (9, 0, 2, [], [1])
    ]


def test_value_profiles(spark):
    v = [visit(1, DAY), visit(None, DAY), visit(2, DAY, checkin="manual", off="Sim"), visit(3, DAY, checkin=None, off=None)]
    visits = make_tables(spark, visits=v).visits
    assert _rows(audits.off_route_values(visits, S)) == [("Não", True, 2), ("Sim", False, 1), (None, True, 1)]
    assert _rows(audits.checkin_type_profile(visits, S)) == [("Manual", True, 2, 1), ("manual", False, 1, 1), (None, False, 1, 1)]


def test_repeats_and_versions_of_a_visit(spark):
    late = datetime(2026, 11, 9)
    v = [visit(1, DAY), visit(1, DAY), visit(1, DAY, synced=late), visit(2, DAY), visit(None, DAY), visit(None, DAY)]
    got = audits.repeated_visit_ids(make_tables(spark, visits=v).visits, S)
    assert _rows(got) == [(1, 3, 2, ts(DAY), late)]


def test_days_and_holidays(spark):
    v = [visit(1, DAY), visit(None, DAY), visit(2, DAY, off="Sim"), visit(3, NEXT, checkin=None), visit(4, None)]
    t = make_tables(spark, visits=v, holidays=[(D(2026, 11, 2), "a"), (D(2026, 11, 2), "b"), (D(2026, 12, 25), "c")])
    assert _rows(audits.holiday_visits(t.visits, t.holidays, S)) == [(D(2026, 11, 2), 3, 2, 2, 1)]
    assert _rows(audits.daily_visit_audit(t.visits, t.holidays, S)) == [
        (D(2026, 11, 2), 3, 1, 1, True, 0, 0, 0), (D(2026, 11, 3), 1, 0, 0, False, 1, 0, 1)
    ]


def test_histories_equal_single_runs(spark, sf0001):
    first, last = "2026-11-14", "2026-11-23"
    units = jobs.key_unit_history(spark, sf0001, first, last).where("run_date in ('2026-11-14', '2026-11-23')")
    board = jobs.weekly_board_history(spark, sf0001, first, last)
    assert [r.run_date for r in board.orderBy("run_date").collect()] == [D(2026, 11, 16), D(2026, 11, 23)]
    figures = ["done", "planned", "adherence_pct"]
    want = []
    for day in (first, last):
        one = jobs.key_unit_adherence(spark, sf0001, day).where("period = 'month'")
        want += _rows(one.select(F.lit(day).cast("date"), "unit", *figures))
    assert want and _rows(units) == sorted(want, key=repr)
    for r in board.collect():
        one = {p.period: p for p in jobs.overall_adherence(spark, sf0001, r.run_date).collect()}
        assert (r.week_done, r.week_planned, r.week_pct) == tuple(one["week"][c] for c in figures)
        assert r.month_pct == one["month"].adherence_pct
