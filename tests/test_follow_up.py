"""Follow-up lists, the dated area history and the current-state table, on small tables
made up for the tests."""

from __future__ import annotations

from datetime import datetime

from routemeter.plans import area_periods, follow_up
from routemeter.plans.inputs import Inputs, scope_between
from routemeter.settings import DEFAULT_SETTINGS
from routemeter.sources.current_visits import QUARANTINE, merge_visits, read_current

from tables import D, make_tables, ts, visit


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_store_is_missed_from_its_last_done_visit_on(spark):
    planned = {"checkin": "GPS", "pos": "5-A"}
    v = [
        visit(1, "2026-11-02", **planned),  # before the last done visit
        visit(2, "2026-11-03", pos="005 - A"),
        visit(3, "2026-11-04", **planned),
        visit(4, "2026-11-06", leader="L3", **planned),
        visit(4, "2026-11-06", leader="L3", **planned),
        visit(5, "2026-11-06", leader=None, **planned),
        visit(6, "2026-11-23", pos="5-A"),  # the run date itself doesn't count
        visit(7, "2025-01-01", checkin=None, pos="6"),  # never done
        visit(8, "2026-11-04", checkin=None, pos="no code"),
    ]
    t = make_tables(spark, visits=v)
    missed = follow_up.missed_stores(t.visits, t.holidays, D(2026, 11, 23), DEFAULT_SETTINGS)
    assert _rows(missed) == [
        (5, D(2026, 11, 3), 2, D(2026, 11, 4), ["L3"]),
        (6, None, 1, D(2025, 1, 1), ["L1"]),
    ]
    again = [*v, visit(9, "2026-11-22", pos="5-B"), visit(9, "2026-11-22", pos="6-B")]
    t = make_tables(spark, visits=again)
    assert follow_up.missed_stores(t.visits, t.holidays, D(2026, 11, 23), DEFAULT_SETTINGS).isEmpty()


def test_the_teams_points_add_up_to_the_change(spark):
    v = [visit(i, "2026-10-05", checkin="Manual" if i % 2 else None, leader=f"L{i % 3}") for i in range(10)]
    v += [visit(i, "2026-11-05", checkin="Manual" if i % 4 else None, leader=f"L{i % 5}") for i in range(12)]
    v += [visit(1, "2026-11-06", leader=None)]
    inp = Inputs(make_tables(spark, visits=v), scope_between(spark, "2026-11-24"))
    inp.scope = type(inp.scope)(inp.scope.run_dates)  # the whole table
    rows = follow_up.change_drivers(inp).collect()
    assert {r.month for r in rows} == {D(2026, 11, 1)} and len(rows) == 6
    assert abs(sum(r.points for r in rows) - (100 * 10 / 13 - 100 * 5 / 10)) < 1e-5


def test_names_are_repaired_within_two_edits(spark):
    mapped = [(n, "x") for n in ("Ana Souza", "ana souza", "Bruno Lima", "Bo", "Zoé")]
    seen = ["  ANA  SOUZÁ ", "Bruma Lima", "Bruxyz Lima", "Bruno Lima", "B", "", "runo Limaa", None]
    v = [visit(i, "2026-11-02", leader=name) for i, name in enumerate(seen)]
    t = make_tables(spark, visits=v, leader_areas=mapped)
    got = {r.leader: (r.distance, r.suggestions) for r in follow_up.name_repairs(t.visits, t.leader_areas).collect()}
    assert got == {
        "  ANA  SOUZÁ ": (0, ["Ana Souza", "ana souza"]),
        "Bruma Lima": (2, ["Bruno Lima"]),
        "Bruxyz Lima": (None, []),
        "B": (1, ["Bo"]),
        "": (2, ["Bo"]),
        "runo Limaa": (2, ["Bruno Lima"]),
    }


def test_the_area_history_follows_the_mapping(spark, tmp_path):
    start, day = D(2026, 1, 1), D(2026, 12, 1)
    periods = [("A", "X", None, None), ("B", "X", start, None), ("C", None, start, None), ("D", "X", None, start)]
    t = make_tables(spark, leader_area_periods=[*periods, periods[0]], leader_areas=[("A", "X"), ("B", "Y"), ("C", None), ("D", "X"), ("D", "X")])
    new = area_periods.updated_periods(t.leader_area_periods, t.leader_areas, day)
    want = sorted([periods[0], ("B", "X", start, day), ("B", "Y", day, None), *periods[2:], ("D", "X", day, None)], key=repr)
    assert _rows(new) == want
    assert _rows(area_periods.updated_periods(new, t.leader_areas, day)) == want

    path = f"{tmp_path}/history"
    assert area_periods.read_periods(spark, path) == (None, 0)
    area_periods.write_periods(t.leader_area_periods, path, 1)
    area_periods.write_periods(new, path, 2)
    stored, version = area_periods.read_periods(spark, path)
    assert version == 2 and _rows(stored) == want


def test_past_visits_stay_under_the_former_area(spark):
    v = [visit(1, "2026-11-02"), visit(2, "2026-11-03", checkin=None), visit(3, "2026-11-03", synced=datetime(2026, 11, 5))]
    periods = [("L1", "Old", None, D(2026, 11, 3)), ("L1", " ", D(2026, 11, 3), None)]
    inp = Inputs(make_tables(spark, visits=v, leader_area_periods=periods), scope_between(spark, "2026-11-04"))
    got = {r.area: tuple(r)[2:] for r in area_periods.area_restatement(inp).collect()}
    assert {a: (f[0], f[1], f[3], f[4]) for a, f in got.items()} == {"Old": (1, 1, 1, 1), "Não Identificada": (0, 1, 1, 2)}


def test_batches_merge_to_the_same_table_in_any_order(spark, tmp_path):
    late = datetime(2026, 11, 20)
    rows = [
        visit(1, "2026-11-02", checkin=None),
        visit(1, "2026-11-05", synced=late),  # moved to another day
        visit(2, "2026-11-05", worker=None, synced=late),
        visit(2, "2026-11-05", worker="Bia", synced=late),  # tie: NULL comes last
        visit(3, "2026-11-06"),
        visit(None, "2026-11-06"),
        visit(None, "2026-11-06"),
        visit(4, None),
        visit(5, "2026-11-06", synced=ts("2026-11-05")),
    ]
    frame = make_tables(spark, visits=rows).visits
    tables = []
    for i, batches in enumerate([[rows], [rows[:1], rows[1:3], rows[3:]], [rows[3:], rows[1:3], rows[:1], rows[:1]]]):
        path, aside = f"{tmp_path}/{i}", f"{tmp_path}/aside{i}"
        for n, batch in enumerate(batches):
            merge_visits(spark.createDataFrame(batch, frame.schema), path, aside, str(n))
        tables.append(_rows(read_current(spark, path)))
        reasons = [r.reason for r in spark.read.schema(QUARANTINE).parquet(aside).collect()]
        assert sorted(reasons) == ["no visit id", "no visit id", "no visit time", "visit after sync"]
    assert tables[0] == tables[1] == tables[2]
    assert [(r[0], r[4], r[8]) for r in tables[0]] == [
        (1, "Ana", D(2026, 11, 5)), (2, "Bia", D(2026, 11, 5)), (3, "Ana", D(2026, 11, 6))
    ]
