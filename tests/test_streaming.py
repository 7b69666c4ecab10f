"""Streaming jobs: a restart from the checkpoint neither loses nor repeats rows,
and the live day-by-area table equals the batch figures."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from routemeter.functions.measures import measure
from routemeter.operators.dimensions import with_area
from routemeter.plans.inputs import Inputs, Scope
from routemeter.operators.periods import run_dates_between
from routemeter.settings import Settings
from routemeter.sources.schemas import LANDED_VISITS, VISITS
from routemeter.sources.storage import read_if_written
from routemeter.sources.tables import load_tables
from routemeter.streaming.day_adherence import DAY_ADHERENCE, day_area_counts, start_day_adherence
from routemeter.streaming.ingest import start_ingest, visit_stream

from compare import as_bag
from tables import visit


def _split_source(spark, visits, folder):
    """Two arrival batches of visit files, cut by sync time."""
    cut = F.lit("2026-11-01").cast("timestamp_ntz")
    early = os.path.join(folder, "batch1")
    late = os.path.join(folder, "batch2")
    visits.where(F.col("synced_at") < cut).coalesce(2).write.parquet(early)
    visits.where(F.col("synced_at") >= cut).coalesce(2).write.parquet(late)
    return early, late


def _arrive(src_dir, batch_dir, tag):
    for name in os.listdir(batch_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(batch_dir, name), os.path.join(src_dir, f"{tag}-{name}"))


def test_ingest_restart_keeps_every_row_once(spark, sf001):
    visits = load_tables(spark, sf001).visits
    work = tempfile.mkdtemp(prefix="ingest-test-")
    early, late = _split_source(spark, visits, work)
    src = os.path.join(work, "arriving")
    os.makedirs(src)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _arrive(src, early, "a")
    start_ingest(visit_stream(spark, src), table, ckpt).awaitTermination()
    _arrive(src, late, "b")
    start_ingest(visit_stream(spark, src), table, ckpt).awaitTermination()
    start_ingest(visit_stream(spark, src), table, ckpt).awaitTermination()
    landed = spark.read.schema(LANDED_VISITS).parquet(table)
    expected = visits.withColumn("visit_day", F.to_date("visit_ts"))
    cols = [f.name for f in LANDED_VISITS.fields]
    assert as_bag(landed.select(*cols).collect()) == as_bag(expected.select(*cols).collect())


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = [visit(i, "2026-10-01") for i in range(4000)]
    spark.createDataFrame(rows, VISITS).coalesce(1).write.parquet(f"{tmp_path}/visits")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if the day were large
    try:
        start_ingest(visit_stream(spark, f"{tmp_path}/visits"), f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    landed = spark.read.schema(LANDED_VISITS).parquet(f"{tmp_path}/table")
    assert landed.count() == 4000 and 1 < len(landed.inputFiles()) <= 8


def test_day_adherence_restart_equals_batch(spark, sf001):
    tables = load_tables(spark, sf001)
    s = Settings()
    work = tempfile.mkdtemp(prefix="day-adherence-test-")
    early, late = _split_source(spark, tables.visits, work)
    src = os.path.join(work, "arriving")
    os.makedirs(src)
    results, ckpt = os.path.join(work, "results"), os.path.join(work, "ckpt")

    def run():
        counts = day_area_counts(visit_stream(spark, src), tables.holidays, tables.leader_areas, s)
        start_day_adherence(counts, results, ckpt).awaitTermination()

    _arrive(src, early, "a")
    run()
    _arrive(src, late, "b")
    run()
    run()
    live = read_if_written(spark, results, DAY_ADHERENCE)
    inp = Inputs(tables, Scope(run_dates_between(spark, "2026-11-23", "2026-11-23")), s)
    batch = with_area(inp.team, tables.leader_areas, s, True).groupBy("visit_day", "area").agg(
        F.sum("done").alias("done"), F.sum("planned").alias("planned")
    )
    assert as_bag(live.collect()) == as_bag(batch.select("visit_day", "area", *measure()).collect())
