"""Figures of any period from stored summaries, against counts of the visits themselves."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from routemeter import jobs
from routemeter.operators.day_blocks import covering_blocks
from routemeter.operators.periods import period_table, rollup, run_dates_between
from routemeter.plans.oracle_sql import ELIGIBLE_ROWS_SQL, PCT
from routemeter.settings import DEFAULT_SETTINGS

from compare import duckdb_rows

PERIODS_SQL = ELIGIBLE_ROWS_SQL + f"""
, asked AS (SELECT * FROM (VALUES {{periods}}) t(start_date, end_date)),
placed AS (
  SELECT e.*, COALESCE(area, 'Não Identificada') AS area, NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS name
  FROM e LEFT JOIN la USING (leader)
)
SELECT start_date, end_date, area, count(*) FILTER (is_done), count(visit_id),
       {PCT.format(d="count(*) FILTER (is_done)", p="count(visit_id)")}, count(DISTINCT name)
FROM asked JOIN placed ON visit_day >= start_date AND visit_day < end_date GROUP BY ALL
"""


def assert_figures(found, tables, periods):
    _, rows = duckdb_rows(tables, PERIODS_SQL.format(periods=", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in set(periods))))
    want = {r[:3]: r[3:] for r in rows}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (*figures, workers) in want.items():
        assert list(got[key][:3]) == figures and abs(got[key][3] - workers) <= 0.05 * workers, key


def test_rolling_weeks(spark, sf001):
    assert_figures(jobs.any_period_summary(spark, sf001), sf001, jobs.ROLLING_WEEKS)


def test_stored_summaries_answer_further_periods(spark, sf001, tmp_path):
    folder = jobs.store_period_summaries(spark, sf001, f"{tmp_path}/summaries")
    day = date(2026, 9, 1)
    periods = [(day, day + timedelta(days=n)) for n in (1, 2, 33, 91)] + [(date(1970, 1, 1), date(2100, 1, 1)), (day, day), (day, day + timedelta(days=1))]
    none = f"{tmp_path}/no tables"  # no visits are read
    assert_figures(jobs.any_period_summary(spark, none, periods, folder), sf001, periods)
    one = jobs.any_period_summary(spark, none, periods[2:3], folder)
    assert {(r.area, r.done, r.planned) for r in one.collect()} <= {(r.area, r.done, r.planned) for r in jobs.any_period_summary(spark, none, periods, folder).collect()}


@pytest.mark.parametrize(("start", "top"), [(-5, 8), (0, 8), (3, 5), (20_000, 8), (20_001, 1)])
def test_blocks_cover_each_day_once(spark, start, top):
    ends = spark.range(0, 1200, 7).select(F.date_from_unix_date(F.lit(start)).alias("a"), (F.col("id") + start).cast("int").alias("n"))
    for r in ends.select("n", covering_blocks(F.col("a"), F.date_from_unix_date("n"), top).alias("blocks")).collect():
        days = sorted(d for level, block in r.blocks for d in range(block << level, (block + 1) << level))
        assert days == list(range(start, r.n)) and len(r.blocks) <= 2 * top + 1200 // 2**top + 1


@pytest.mark.parametrize("keys", [[], ["worker"]])
def test_backfills_sum_blocks_to_the_same_figures(spark, keys):
    days = spark.range(700).select(
        F.date_add(F.lit(date(2025, 11, 20)), (F.col("id") % 80).cast("int")).alias("visit_day"),
        F.when(F.col("id") % 9 > 0, (F.col("id") % 9).cast("string")).alias("worker"),
        (F.col("id") % 3).alias("done"),
        F.lit(3).cast("long").alias("planned"),
    )
    runs = run_dates_between(spark, "2025-12-01", "2026-02-10")
    table = period_table(runs)
    found = rollup(days, table, keys, DEFAULT_SETTINGS, 72).collect()
    one_by_one = days.join(table, (F.col("visit_day") >= F.col("start_date")) & (F.col("visit_day") < F.col("end_date")))
    want = one_by_one.groupBy("run_date", "period", *keys).agg(F.sum("done"), F.sum("planned")).collect()
    assert len(found) == len(want) > 100 and set(map(tuple, found)) == set(map(tuple, want))
