"""Live status of every outbox item while reports are being sent.

Outbox items and receipts are two streams that meet in one running total per item, so it does
not matter which comes first. A missed deadline is no event: what is stored of an open item is
its deadline, and whoever reads the table after it sees the item as unconfirmed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from routemeter.plans.outbox import OUTBOX
from routemeter.sources.schemas import DELIVERY_RECEIPTS
from routemeter.streaming.results import read_rows, replace_rows

#: Hours after the beginning of its run date until which an item may be confirmed.
DEADLINE_HOURS = 24
#: The stored table: ``status`` and ``decided_at`` are null while an item is open.
STATUS = StructType(
    [
        StructField("seq", IntegerType()),
        StructField("kind", StringType()),
        StructField("recipient", StringType()),
        StructField("phone", StringType()),
        StructField("status", StringType()),
        StructField("decided_at", TimestampNTZType()),
        StructField("deadline", TimestampNTZType()),
        StructField("run_date", DateType()),
    ]
)


def outbox_stream(spark: SparkSession, outbox_dir: str) -> DataFrame:
    return spark.readStream.schema(OUTBOX).parquet(outbox_dir).where(F.col("seq").isNotNull())


def receipt_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(DELIVERY_RECEIPTS).parquet(source)


def item_totals(items: DataFrame, receipts: DataFrame, deadline_hours: int = DEADLINE_HOURS) -> DataFrame:
    """run_date, seq, deadline, item and the receipts that came in time, over all rows so far.

    The state holds one row per item with its distinct receipts, a few per message part."""
    item = F.struct("kind", "recipient", "phone", F.size("messages").alias("parts"))
    receipt = F.struct("part_no", "ok", "sent_at")
    sent = items.select("run_date", "seq", item.alias("item"), F.lit(None).cast("struct<part_no: int, ok: boolean, sent_at: timestamp_ntz>").alias("receipt"))
    back = receipts.where(F.col("ok").isNotNull() & F.col("sent_at").isNotNull()).select(
        "run_date", "seq", F.lit(None).cast(sent.schema["item"].dataType).alias("item"), receipt.alias("receipt")
    )
    deadline = F.col("run_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(deadline_hours))
    both = sent.union(back).withColumn("deadline", deadline)
    in_time = F.when(F.col("receipt.sent_at") < F.col("deadline"), F.col("receipt"))
    return both.groupBy("run_date", "seq", "deadline").agg(F.max("item").alias("item"), F.collect_set(in_time).alias("receipts"))


def decided(totals: DataFrame) -> DataFrame:
    """The stored columns of every item that has arrived.

    An item failed if one of its parts did, at the first failure; it was sent once every part
    has a receipt. Receipts of parts that the item doesn't have are ignored."""
    own = F.filter("receipts", lambda r: r["part_no"].between(1, F.col("item.parts")))
    rows = totals.where(F.col("item").isNotNull()).withColumn("own", own)
    failed_at = F.array_min(F.transform(F.filter("own", lambda r: ~r["ok"]), lambda r: r["sent_at"]))

    def first_receipt(part: Column) -> Column:
        return F.array_min(F.transform(F.filter("own", lambda r: r["part_no"] == part), lambda r: r["sent_at"]))

    complete = (F.col("item.parts") > 0) & (F.size(F.array_distinct("own.part_no")) == F.col("item.parts"))
    sent_at = F.when(complete, F.array_max(F.transform(F.array_distinct("own.part_no"), first_receipt)))
    status = F.when(failed_at.isNotNull(), F.lit("failed")).when(sent_at.isNotNull(), F.lit("sent"))
    return rows.select(
        "seq", "item.kind", "item.recipient", "item.phone", status.alias("status"), F.coalesce(failed_at, sent_at).alias("decided_at"), "deadline", "run_date"
    )


def start_delivery_status(totals: DataFrame, results: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the items in ``results`` up to date, by run date. A micro-batch replaces the items
    that it changes by their new totals, so replaying it after a stop changes nothing."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = decided(batch).persist()
        replace_rows(rows, rows, results, ["run_date", "seq"], "run_date")
        rows.unpersist()

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_status(spark: SparkSession, results: str, now: datetime | None = None) -> DataFrame:
    """run_date, seq, kind, recipient, phone, status, decided_at as of ``now``, by default after
    all deadlines. An open item is ``pending`` before its deadline, then ``unconfirmed``."""
    late = F.lit(True) if now is None else F.col("deadline") <= F.lit(now).cast("timestamp_ntz")
    unconfirmed = F.when(late, F.lit("unconfirmed")).otherwise("pending")
    return read_rows(spark, results, STATUS, "run_date").select(
        "run_date", "seq", "kind", "recipient", "phone",
        F.coalesce("status", unconfirmed).alias("status"),
        F.coalesce("decided_at", F.when(late, F.col("deadline"))).alias("decided_at"),
    )
