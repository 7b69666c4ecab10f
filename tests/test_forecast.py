"""The forecast of reference days: closer to the final counts than the reported ones, and
blind to what had not arrived."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from routemeter import jobs
from routemeter.plans.forecast import growth_by_run
from routemeter.settings import Settings
from routemeter.sources.schemas import HOLIDAYS, VISITS

from conftest import data_dir
from tables import visit, ts


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_are_closer_than_reports(spark, scale):
    found = jobs.reference_day_forecast(spark, data_dir(scale)).collect()
    assert len(found) == len({r.run_date for r in found}) == 78
    for r in found:
        assert r.forecast_done >= r.done_then and r.forecast_planned >= r.planned_then
        assert (r.forecast_pct is None) == (r.forecast_planned == 0)
    late = [r for r in found if r.run_date >= date(2026, 10, 15)]
    for c in ("done", "planned"):
        off = [sum(abs(r[f"{when}"] - r[f"{c}_now"]) for r in late) for when in (f"forecast_{c}", f"{c}_then")]
        assert off[0] <= 0.8 * off[1], (c, off)


def test_later_rows_have_no_influence(spark, sf001, tmp_path):
    run = "2026-11-05"
    shutil.copy(f"{sf001}/holidays.parquet", tmp_path / "holidays.parquet")
    visits = spark.read.parquet(f"{sf001}/visits.parquet")
    visits.where(F.col("synced_at") < F.lit(run).cast("timestamp_ntz")).write.parquet(f"{tmp_path}/visits.parquet")
    whole, known = (jobs.reference_day_forecast(spark, d, run, run).first() for d in (sf001, str(tmp_path)))
    assert [whole.forecast_done, whole.forecast_planned] == pytest.approx([known.forecast_done, known.forecast_planned])
    assert whole.planned_now > known.planned_now


def test_growth_from_one_age_to_the_next(spark):
    # day 1: two visits at once, one a day late, one two days late; day 2: two at once, two a day late
    delays = {"2026-10-01": [1, 1, 2, 3], "2026-10-02": [2, 2, 3, 3]}
    rows = [visit(i, day, synced=ts(f"2026-10-{d:02}", 20)) for day, synced in delays.items() for i, d in enumerate(synced)]
    growth = growth_by_run(spark.createDataFrame(rows, VISITS), spark.createDataFrame([], HOLIDAYS), date(2026, 10, 3), date(2026, 10, 5), Settings())
    found = {(r.run_date.day, r.age): r.planned for r in growth.collect()}
    assert found[3, 0] == pytest.approx(3 / 2)  # only day 1 is a day old
    assert found[4, 0] == pytest.approx(7 / 4 * 4 / 3)
    assert found[4, 1] == pytest.approx(4 / 3)
    assert found[5, 0] == pytest.approx(7 / 4 * 8 / 7)
