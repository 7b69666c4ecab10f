"""Live alerts for customers whose planned visits keep being missed.

A customer's days are a running total, to which late and repeated visits can be added in any
order. Whenever a customer's days change, all their alerts are worked out anew and replace the
stored ones. So a late visit may shorten, split or end a run of misses, and a restart raises no
alert twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType

from routemeter.functions.codes import customer_code
from routemeter.functions.predicates import is_done, on_route
from routemeter.operators.visits import holiday_days
from routemeter.settings import Settings
from routemeter.streaming.results import read_rows, replace_rows

#: Missed days after which a run raises an alert.
LEAST_DAYS = 3
#: Customers are dealt into so many partitions of the stored table.
PARTS = 64
ALERTS = StructType(
    [
        StructField("customer_code", IntegerType()),
        StructField("first_missed_day", DateType()),
        StructField("alert_day", DateType()),
        StructField("missed_days", LongType()),
        StructField("recovered_day", DateType()),
        StructField("leaders", ArrayType(StringType())),
    ]
)
_STORED = StructType(ALERTS.fields + [StructField("part", IntegerType())])


def customer_days(visits: DataFrame, holidays: DataFrame, settings: Settings) -> DataFrame:
    """customer_code and what is known of their days: distinct (day, done, planned, leader).

    However many visits a customer has, the state holds only their distinct days and leaders;
    they are brought together before the shuffle."""
    code, day = customer_code(F.col("point_of_sale"), settings), F.to_date("visit_ts")
    v = visits.where(on_route(F.col("off_route"), settings) & (F.col("visit_ts") <= F.col("synced_at"))).select(
        code.alias("customer_code"), day.alias("visit_day"), is_done(F.col("checkin_type"), settings).alias("done"), F.col("visit_id").isNotNull().alias("planned"), "leader"
    )
    v = v.where((F.col("customer_code") != settings.unknown_customer_code) & (F.col("done") | F.col("planned")))
    v = v.join(holiday_days(holidays), "visit_day", "left_anti")
    return v.groupBy("customer_code").agg(F.collect_set(F.struct("visit_day", "done", "planned", "leader")).alias("days"))


def missed_runs(customers: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """One row per run of at least ``least_days`` missed days with no done day between them."""
    rows = customers.select("customer_code", F.inline("days"))
    leaders = F.array_sort(F.collect_set(F.when(F.col("planned"), F.col("leader")))).alias("leaders")
    days = rows.groupBy("customer_code", "visit_day").agg(F.bool_or("done").alias("done"), leaders)
    by_day = Window.partitionBy("customer_code").orderBy("visit_day")
    done_day = F.when(F.col("done"), F.col("visit_day"))
    runs = days.select(
        "*",
        F.count(done_day).over(by_day).alias("run"),
        F.min(done_day).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("recovered_day"),
    )
    missed = runs.where(~F.col("done")).groupBy("customer_code", "run", "recovered_day").agg(
        F.array_sort(F.collect_list(F.struct("visit_day", "leaders"))).alias("days")
    )
    alert = F.col("days")[least_days - 1]
    return missed.where(F.size("days") >= least_days).select(
        "customer_code",
        F.col("days")[0]["visit_day"].alias("first_missed_day"),
        alert["visit_day"].alias("alert_day"),
        F.size("days").cast("long").alias("missed_days"),
        "recovered_day",
        alert["leaders"].alias("leaders"),
    )


def start_store_alerts(
    customers: DataFrame, results: str, checkpoint: str, least_days: int = LEAST_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts in ``results`` up to date with the customers' days."""
    part = F.pmod(F.hash("customer_code"), F.lit(PARTS)).alias("part")

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        alerts = missed_runs(changed, least_days).select("*", part)
        replace_rows(alerts, changed.select("customer_code", part), results, ["customer_code"], "part")
        changed.unpersist()

    writer = customers.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, results: str) -> DataFrame:
    return read_rows(spark, results, _STORED, "part").select(ALERTS.fieldNames())
