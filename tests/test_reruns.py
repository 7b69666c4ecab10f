"""Reruns replace what was written before, and tables may be files or folders."""

from __future__ import annotations

import shutil

import pytest

from routemeter import jobs
from routemeter.sources.landing import land_visits, read_landed
from routemeter.sources.tables import read_table


@pytest.fixture
def folder_tables(spark, sf0001, tmp_path):
    """The tables, with the visits as a folder of part files."""
    for name in ("holidays", "leader_areas", "leader_phones", "customer_groups", "customer_chains", "chains"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf0001}/visits.parquet").repartition(3).write.parquet(f"{tmp_path}/visits.parquet")
    return str(tmp_path)


def test_streams_read_a_folder_like_a_file(spark, sf0001, folder_tables):
    for job in (jobs.streaming_visit_ingest, jobs.streaming_day_adherence):
        one, many = job(spark, sf0001), job(spark, folder_tables)
        assert one.count() > 0 and one.schema == many.schema
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_an_outbox_that_becomes_empty_is_cleared(spark, folder_tables, tmp_path):
    out = f"{tmp_path}/outbox"
    first = jobs.daily_outbox(spark, folder_tables, run_date="2026-11-24", outbox_dir=out).count()
    other = jobs.daily_outbox(spark, folder_tables, run_date="2026-11-25", outbox_dir=out).count()
    assert first > 0 and other > 0
    roster = read_table(spark, folder_tables, "leader_areas").limit(0).toPandas()
    spark.createDataFrame(roster, "leader string, area string").write.parquet(f"{tmp_path}/none")
    shutil.copytree(f"{tmp_path}/none", f"{tmp_path}/empty/leader_areas.parquet")
    for name in ("holidays", "leader_phones", "customer_groups", "customer_chains", "chains"):
        shutil.copy(f"{folder_tables}/{name}.parquet", f"{tmp_path}/empty/{name}.parquet")
    shutil.copytree(f"{folder_tables}/visits.parquet", f"{tmp_path}/empty/visits.parquet")
    assert jobs.daily_outbox(spark, f"{tmp_path}/empty", run_date="2026-11-24", outbox_dir=out).count() == 0
    assert jobs.outbox_backfill(spark, f"{tmp_path}/empty", "2026-11-24", "2026-11-24", outbox_dir=out).count() == 0
    assert jobs._read_written(spark, out).count() == other


@pytest.mark.parametrize("job", [jobs.outbox_backfill, jobs.weekly_board_history, jobs.area_adherence_history, jobs.key_unit_history])
def test_a_reversed_range_is_an_error(spark, sf0001, job):
    with pytest.raises(ValueError, match="is after"):
        job(spark, sf0001, "2026-11-24", "2026-11-15")


def test_landing_replaces_the_table_and_writes_few_files(spark, sf001, tmp_path):
    visits, path = read_table(spark, sf001, "visits").repartition(16), f"{tmp_path}/landed"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        land_visits(visits, path)
        days = visits.selectExpr("to_date(visit_ts) day").distinct().count()
        assert len(list((tmp_path / "landed").rglob("*.parquet"))) <= 1.2 * days
        land_visits(visits.where("visit_ts < '2026-10-01'"), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_landed(spark, path).count() == visits.where("visit_ts < '2026-10-01'").count()
