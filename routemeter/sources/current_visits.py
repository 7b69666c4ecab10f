"""The current-state visit table: the newest version of every visit.

Rows that can't be used are set aside in a quarantine table with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from routemeter.sources.schemas import LANDED_VISITS, VISITS
from routemeter.sources.storage import read_if_written, shared_dir

#: Visit columns that decide between versions synced at the same time, in this order.
TIE_BREAKERS = ["visit_ts", "checkin_type", "off_route", "worker", "leader", "point_of_sale"]
QUARANTINE = StructType(VISITS.fields + [StructField("reason", StringType()), StructField("batch", StringType())])


def with_reason(visits: DataFrame) -> DataFrame:
    """The rows with ``reason``: why a row can't be used, NULL if it can."""
    reason = (
        F.when(F.col("visit_id").isNull(), F.lit("no visit id"))
        .when(F.col("visit_ts").isNull(), F.lit("no visit time"))
        .when(F.col("synced_at").isNull(), F.lit("no sync time"))
        .when(F.col("visit_ts") > F.col("synced_at"), F.lit("visit after sync"))
    )
    return visits.select(*VISITS.fieldNames(), reason.alias("reason"))


def newest_versions(usable: DataFrame) -> DataFrame:
    """One row per visit id: the last synced, ties to the first by ``TIE_BREAKERS`` with
    NULLs last. It is a minimum over whole rows, so map-side aggregation absorbs an id
    with many versions, and batches may be merged in any split and order."""
    before = F.expr("timestamp_ntz'1970-01-01 00:00:00' - synced_at")
    order = [c for name in TIE_BREAKERS for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    first = F.min(F.struct(before.alias("before"), *order, F.col("synced_at"))).alias("row")
    rows = usable.groupBy("visit_id").agg(first)
    columns = [F.col("visit_id") if n == "visit_id" else F.col(f"row.{n}").alias(n) for n in VISITS.fieldNames()]
    return rows.select(*columns, F.to_date("row.visit_ts").alias("visit_day"))


def merge_visits(batch: DataFrame, table: str, quarantine: str, name: str) -> None:
    """Merge newly synced rows into ``table``, partitioned by visit day.

    Only the days that the batch touches are rewritten: its own, and those under which
    the table holds an older version of one of its visits. Merging a batch again changes
    nothing. Its unusable rows go to the ``quarantine`` partition ``name``, repeats kept."""
    spark = batch.sparkSession
    rows = with_reason(batch)
    (
        rows.where(F.col("reason").isNotNull())
        .withColumn("batch", F.lit(name))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine)
    )
    merged = newest_versions(rows.where(F.col("reason").isNull()))
    present = read_if_written(spark, table, LANDED_VISITS)
    if present is not None:
        shared_dir(spark)
        # checkpoints, since these rows come from the partitions about to be replaced
        new = merged.checkpoint()
        present = present.where(F.col("visit_id").isNotNull())
        older = present.join(new.select("visit_id"), "visit_id", "left_semi").select("visit_day")
        days = older.union(new.select("visit_day")).distinct().checkpoint()
        kept = present.join(days, "visit_day", "left_semi").select(*VISITS.fieldNames())
        merged = newest_versions(kept.unionByName(new.drop("visit_day"))).checkpoint()
        # a day that lost its last visit still needs a row to replace its partition
        emptied = days.join(merged.select("visit_day"), "visit_day", "left_anti")
        marks = [F.lit(None).cast(f.dataType).alias(f.name) for f in VISITS.fields]
        merged = merged.unionByName(emptied.select(*marks, "visit_day"))
    (
        merged.hint("rebalance", F.col("visit_day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("visit_day")
        .parquet(table)
    )


def read_current(spark, table: str) -> DataFrame:
    """The table's visits; empty if none were ever merged."""
    rows = read_if_written(spark, table, LANDED_VISITS)
    return spark.createDataFrame([], LANDED_VISITS) if rows is None else rows.where(F.col("visit_id").isNotNull())
