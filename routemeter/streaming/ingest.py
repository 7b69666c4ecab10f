"""Continuous landing of visit rows into the day-partitioned visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routemeter.sources.landing import with_visit_day
from routemeter.sources.schemas import VISITS

#: Tasks that write the visits of one day in a micro-batch.
TASKS_PER_DAY = 8


def visit_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Visit files arriving under ``source`` as a stream with the declared schema.
    ``source`` is a folder, or a pattern that matches folders or single files. Files
    are taken in arrival order, and rows in file order."""
    reader = spark.readStream.schema(VISITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_ingest(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving row to ``table`` partitioned by its own visit day.

    No watermark is set, so no row is ever dropped for lateness: a row synced
    weeks later lands in its visit day's folder. The file sink and the
    checkpoint commit each micro-batch once, so a restart neither loses nor
    repeats rows. A micro-batch is mostly the visits of one day, so each day is dealt over up
    to ``TASKS_PER_DAY`` tasks and files, however many tasks read it; adaptive execution
    brings small ones together again."""
    share = F.pmod(F.xxhash64("visit_id", "visit_ts", "synced_at"), F.lit(TASKS_PER_DAY))
    writer = (
        with_visit_day(stream)
        .repartition("visit_day", share)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("visit_day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)
