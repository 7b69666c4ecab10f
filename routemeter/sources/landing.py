"""The landed visit table: every source row, partitioned by visit day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemeter.sources.schemas import LANDED_VISITS, VISITS


def with_visit_day(visits: DataFrame) -> DataFrame:
    return visits.select(*[f.name for f in VISITS.fields], F.to_date("visit_ts").alias("visit_day"))


def land_visits(visits: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write every visit row, unchanged, to ``path`` partitioned by ``visit_day``;
    a rerun replaces the table instead of appending to it.

    Rows are rebalanced by day, so that the number of files follows the size of the
    data: small days share a task, and a hot day is split over several."""
    (
        with_visit_day(visits)
        .hint("rebalance", F.col("visit_day"))
        .sortWithinPartitions("visit_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("visit_day")
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table with its declared schema; filters on ``visit_day`` prune folders."""
    return spark.read.schema(LANDED_VISITS).parquet(path).select(*[f.name for f in LANDED_VISITS.fields])
