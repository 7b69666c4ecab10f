"""Stored daily counts: any split and order of batches gives the counts of one load, and a
batch that was stopped or repeated counts once."""

from __future__ import annotations

import random

import pytest

from routemeter.operators.visits import holiday_days
from routemeter.settings import Settings
from routemeter.sources import stored_counts
from routemeter.sources.schemas import HOLIDAYS, VISITS
from routemeter.sources.stored_counts import apply_batch, read_counts
from routemeter.sources.tables import load_tables

from compare import as_bag
from tables import D, visit

HOLIDAY = D(2026, 9, 7)


def rows(seed: int = 5, n: int = 60) -> list[tuple]:
    """Visits that come again with another day, worker, flag or check-in, and exact repeats."""
    chance = random.Random(seed)
    made = []
    for _ in range(n):
        day = f"2026-09-{chance.randint(5, 9):02}"
        late = f"2026-09-{chance.randint(10, 14)}"
        made.append(
            visit(
                chance.choice([None, *range(12)]),
                chance.choice([day] * 9 + [None]),
                chance.choice(["Manual", "Manual e GPS", None, "manual"]),
                chance.choice(["Não", None, "Sim"]),
                chance.choice(["Ana", " Ana ", "Rui", None, " "]),
                chance.choice(["L1", "L2", None]),
                synced=visit(0, late, hour=chance.randint(8, 12))[1],
            )
        )
    return made + made[:7]


def counts(spark, folder, batches, holidays):
    for name, batch in batches:
        apply_batch(spark.createDataFrame(batch, VISITS), str(folder), name, holidays, Settings())
    return as_bag(read_counts(spark, str(folder)).collect())


@pytest.fixture
def holidays(spark):
    return spark.createDataFrame([(HOLIDAY, "x"), (HOLIDAY, "x")], HOLIDAYS)


def test_batches_in_any_split_and_order(spark, tmp_path, holidays):
    visits = rows()
    want = counts(spark, tmp_path / "one", [("all", visits)], holidays)
    assert want and all(r[0] != HOLIDAY and r[5] <= r[6] for r in want)
    random.Random(1).shuffle(visits)
    split = [("a", visits[:9]), ("b", visits[9:40]), ("none", []), ("c", visits[40:])]
    assert counts(spark, tmp_path / "many", split, holidays) == want
    assert counts(spark, tmp_path / "many", [split[1], split[3]], holidays) == want  # applied again


@pytest.mark.parametrize("step", ["merge_visits", "_add"])
def test_a_stopped_batch_is_completed(spark, tmp_path, holidays, monkeypatch, step):
    visits = rows(6)
    want = counts(spark, tmp_path / "one", [("all", visits)], holidays)
    counts(spark, tmp_path / "two", [("a", visits[:30])], holidays)
    real = getattr(stored_counts, step)

    def stop(*args):
        if step == "merge_visits":
            real(*args)  # the visits are merged, the counts are not
        raise KeyboardInterrupt

    monkeypatch.setattr(stored_counts, step, stop)
    with pytest.raises(KeyboardInterrupt):
        counts(spark, tmp_path / "two", [("b", visits[30:])], holidays)
    monkeypatch.setattr(stored_counts, step, real)
    assert counts(spark, tmp_path / "two", [("b", visits[30:])], holidays) == want


def test_a_batch_rewrites_only_its_days(spark, sf0001, tmp_path):
    t, folder = load_tables(spark, sf0001), str(tmp_path)
    apply_batch(t.visits, folder, "all", t.holidays, Settings())
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "counts").rglob("*.parquet")}
    apply_batch(spark.createDataFrame([visit(-1, "2026-10-06")], VISITS), folder, "one more", t.holidays, Settings())
    kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "counts").rglob("*.parquet") if "2026-10-06" not in str(p)}
    assert kept == {p: at for p, at in before.items() if "2026-10-06" not in str(p)}
    assert holiday_days(t.holidays).where("visit_day = '2026-10-06'").isEmpty()
