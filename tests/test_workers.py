"""Steady stretches, runs of bad days, fair ranks and bursts on hand-made visits, and against
plain Python over the tables."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from routemeter import jobs
from routemeter.operators.periods import run_dates_between
from routemeter.plans.inputs import Inputs, Scope
from routemeter.plans.levels import steady_stretches
from routemeter.settings import Settings

from tables import make_tables


def inputs(spark, **rows):
    return Inputs(make_tables(spark, leader_areas=[("L1", "Filial")], **rows), Scope(run_dates_between(spark, "2026-10-30", "2026-10-30")), Settings())


@pytest.mark.parametrize("run_date", ["2026-11-23", "2026-10-02"])
def test_fair_ranks(spark, sf001, run_date):
    areas = defaultdict(list)
    found = jobs.fair_worker_ranking(spark, sf001, run_date).collect()
    for r in found:
        areas[r.area].append(r)
    assert len(found) > 20
    for rows in areas.values():
        n, d = [r.planned for r in rows], [min(r.done, r.planned) for r in rows]
        size, k, m = sum(n), len(n), Fraction(sum(d), sum(n))
        v = m * (1 - m)
        below = size - Fraction(sum(x * x for x in n), size) - (k - 1)
        r = (sum(a * (Fraction(b, a) - m) ** 2 for a, b in zip(n, d)) / v - (k - 1)) / below if v and below else 0
        r = min(max(r, 0), 1)
        fair = [float(100 * (m + (Fraction(b, a) - m) * a * r / (1 + (a - 1) * r))) for a, b in zip(n, d)]
        assert [x.fair_pct for x in rows] == pytest.approx(fair)
        assert [x.position for x in rows] == [1 + sum(round(y, 6) > round(x, 6) for y in fair) for x in fair]


def plain_stretches(hits, rows, least):
    n, h, best = sum(rows), sum(hits), (0, None)
    for cut in range(1, len(rows)):
        n1, h1 = sum(rows[:cut]), sum(hits[:cut])
        n2, h2, p = n - n1, h - h1, Fraction(h, n)
        if min(n1, n2) * 10 >= n and p not in (0, 1):
            score = (Fraction(h1, n1) - Fraction(h2, n2)) ** 2 / (p * (1 - p) * (Fraction(1, n1) + Fraction(1, n2)))
            best = max(best, (score, -cut)) if best[1] else (score, -cut)
    if best[1] is None or best[0] < least:
        return [(sum(hits), n)]
    cut = -best[1]
    return plain_stretches(hits[:cut], rows[:cut], least) + plain_stretches(hits[cut:], rows[cut:], least)


def test_stretches_equal_a_plain_search():
    random = np.random.default_rng(3)
    for _ in range(60):
        days = random.integers(1, 40)
        rows = random.integers(1, 50, days)
        hits = random.binomial(rows, np.repeat(random.random(4), 10)[:days])
        found = [(int(hits[a:b].sum()), int(rows[a:b].sum())) for a, b in steady_stretches(hits, rows, 9)]
        assert found == plain_stretches(hits.tolist(), rows.tolist(), 9)


def test_planted_shifts_are_found_and_steady_series_left_whole():
    random = np.random.default_rng(1)
    rows = np.full(80, 200)
    shifted = random.binomial(rows, np.repeat([0.9, 0.7], 40))
    assert list(steady_stretches(shifted, rows, 13)) == [(0, 40), (40, 80)]
    assert sum(len(list(steady_stretches(random.binomial(rows, 0.8), rows, 13))) > 1 for _ in range(100)) <= 5


def test_stretches_hold_all_planned_rows(spark, sf001):
    planned = {r.area: r.planned for r in jobs.area_month_adherence(spark, sf001).groupBy("area").agg({"planned": "sum"}).toDF("area", "planned").collect()}
    found = defaultdict(list)
    for r in jobs.area_adherence_shifts(spark, sf001).collect():
        found[r.area].append(r)
    assert {a: sum(r.planned for r in rows) for a, rows in found.items()} == {a: n for a, n in planned.items() if n}
    for rows in found.values():
        rows.sort(key=lambda r: r.first_day)
        assert all(a.last_day < b.first_day for a, b in zip(rows, rows[1:]))
