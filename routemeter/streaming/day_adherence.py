"""Live adherence per visit day and area, updated as visit rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from routemeter.functions.measures import measure
from routemeter.functions.predicates import is_done, on_route
from routemeter.operators.dimensions import area_mapping, join_on_leader
from routemeter.operators.visits import holiday_days
from routemeter.settings import Settings
from routemeter.sources.storage import read_if_written, shared_dir


#: The columns of the results table.
DAY_ADHERENCE = StructType(
    [
        StructField("visit_day", DateType()),
        StructField("area", StringType()),
        StructField("done", LongType()),
        StructField("planned", LongType()),
        StructField("adherence_pct", DecimalType(10, 2)),
    ]
)
#: The same as stored, by month.
RESULTS = StructType(DAY_ADHERENCE.fields + [StructField("month", DateType())])


def day_area_counts(stream: DataFrame, holidays: DataFrame, leader_areas: DataFrame, settings: Settings) -> DataFrame:
    """visit_day, area, done, planned over every row received so far.

    The holiday calendar and the area mapping are static sides of the joins.
    The state holds one row per (visit_day, area), which grows with the calendar
    and the areas, not with the visits, so late rows can always update their day."""
    v = stream.where(F.col("visit_ts").isNotNull() & on_route(F.col("off_route"), settings)).withColumn(
        "visit_day", F.to_date("visit_ts")
    )
    v = v.join(holiday_days(holidays), "visit_day", "left_anti")
    v = join_on_leader(v, area_mapping(leader_areas, settings), "left", settings)
    weight = F.coalesce(F.col("weight"), F.lit(1))
    area = F.coalesce(F.col("area"), F.lit(settings.unknown_area))
    return v.groupBy("visit_day", area.alias("area")).agg(
        F.sum(F.when(is_done(F.col("checkin_type"), settings), weight).otherwise(0)).cast("long").alias("done"),
        F.sum(F.when(F.col("visit_id").isNotNull(), weight).otherwise(0)).cast("long").alias("planned"),
    )


def start_day_adherence(counts: DataFrame, results: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``results`` (visit_day, area, done, planned, adherence_pct) up to date.

    The table is partitioned by month. A micro-batch carries only the days and areas whose
    figures changed, and replaces only their months, so readers keep all others. Figures
    are totals, not additions: a batch replayed after a restart leaves the same table, and
    the state restored from the checkpoint never counts a row twice."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("visit_day", "area", *measure(), F.trunc("visit_day", "month").alias("month"))
        present = read_if_written(batch.sparkSession, results, RESULTS)
        if present is not None:
            shared_dir(batch.sparkSession)
            # checkpoints, since the other rows come from the partitions about to be replaced
            rows = rows.checkpoint()
            others = present.join(rows.select("month").distinct(), "month", "left_semi").join(
                rows.select("visit_day", "area"), ["visit_day", "area"], "left_anti"
            )
            rows = rows.unionByName(others).checkpoint()
        (
            rows.hint("rebalance", F.col("month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(results)
        )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
