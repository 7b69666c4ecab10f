"""Daily counts per leader and worker, kept up to date as batches of visits arrive.

A batch changes the counts by signed amounts. Its rows add to ``done`` and ``planned``. For
the counts that take each visit once, a visit's newest version so far is taken out of the row
it stood in, and the newest one now is put into its own. So no batch has the visits of a month
counted again, and batches give the same counts in any split and order.

A state folder holds the counts (by visit day), the newest version of every visit, and the
changes of every batch. Changes are settled before anything else is touched, and each day
remembers the batches it has taken. So a batch that was stopped anywhere can be applied again,
and one that is complete changes nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from routemeter.functions.names import clean_name
from routemeter.functions.predicates import is_done
from routemeter.operators.visits import on_route_visits, without_holidays
from routemeter.settings import Settings
from routemeter.sources.current_visits import merge_visits, newest_versions, read_current, with_reason
from routemeter.sources.schemas import VISITS
from routemeter.sources.storage import read_if_written, shared_dir

KEYS = ["visit_day", "leader", "worker"]
COUNTS = ["done", "planned", "done_once", "planned_once"]
#: The columns of the stored counts.
DAILY_COUNTS = StructType(
    [StructField("visit_day", DateType()), StructField("leader", StringType()), StructField("worker", StringType())]
    + [StructField(c, LongType()) for c in COUNTS]
)
#: The same as stored: rows with a ``batch`` hold no counts, but tell that their day has taken it.
_STORED = StructType(DAILY_COUNTS.fields + [StructField("batch", StringType())])
_SETTLED = StructType([StructField("batch", StringType())])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])


def count_changes(batch: DataFrame, current: DataFrame, holidays: DataFrame, settings: Settings) -> DataFrame:
    """What ``batch`` adds to the counts, given the newest version so far of every visit.

    Rows are summed as stored and cleaned afterwards, so a batch is shuffled as counts."""

    def counted(visits: DataFrame, each: int, once: int) -> DataFrame:
        done, planned = is_done(F.col("checkin_type"), settings), F.col("visit_id").isNotNull()

        def amount(counts: Column, by: int) -> Column:
            return F.when(counts, F.lit(by)).otherwise(0).cast("long")

        amounts = [amount(done, each), amount(planned, each), amount(done, once), amount(planned, once)]
        return on_route_visits(visits, settings).select(*KEYS, *[a.alias(c) for a, c in zip(amounts, COUNTS, strict=True)])

    columns = VISITS.fieldNames()
    arrived = newest_versions(with_reason(batch).where(F.col("reason").isNull())).select(columns)
    before = current.join(arrived.select("visit_id"), "visit_id", "left_semi").select(columns)
    after = newest_versions(arrived.unionByName(before)).select(columns)
    changes = counted(batch, 1, 0).union(counted(before, 0, -1)).union(counted(after, 0, 1))
    return _summed(without_holidays(_summed(changes), holidays, settings).withColumn("worker", clean_name(F.col("worker"))))


def apply_batch(batch: DataFrame, folder: str, name: str, holidays: DataFrame, settings: Settings) -> None:
    """Bring the counts in ``folder`` up to date with the visits of ``batch``.

    ``name`` tells batches apart: under one name, rows count once, however often they are
    applied. Batches are applied one after the other, and a stopped one first of all."""
    spark = batch.sparkSession
    shared_dir(spark)
    settled = read_if_written(spark, f"{folder}/settled", _SETTLED)
    if settled is None or settled.where(F.col("batch") == name).isEmpty():
        changes = count_changes(batch, read_current(spark, f"{folder}/visits"), holidays, settings)
        (
            changes.withColumn("batch", F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{folder}/changes")
        )
        # one file, so it is there as a whole or not at all
        spark.createDataFrame([(name,)], _SETTLED).coalesce(1).write.mode("append").parquet(f"{folder}/settled")
    merge_visits(batch, f"{folder}/visits", f"{folder}/unusable", name)
    _add(spark, folder, name)


def _add(spark: SparkSession, folder: str, name: str) -> None:
    """Add the changes of a batch to the days that have not taken it yet."""
    changes = read_if_written(spark, f"{folder}/changes", _STORED)
    if changes is None:
        return
    changes = changes.where(F.col("batch") == name)
    stored = read_if_written(spark, f"{folder}/counts", _STORED)
    taken = changes.select("visit_day").distinct()
    if stored is not None:
        changes = changes.join(stored.where(F.col("batch") == name), "visit_day", "left_anti")
        taken = changes.select("visit_day").distinct().checkpoint()
        same_days = stored.join(taken, "visit_day", "left_semi")
        marks = same_days.where(F.col("batch").isNotNull())
        counts = _summed(same_days.where(F.col("batch").isNull()).drop("batch").unionByName(changes.drop("batch")))
    else:
        marks, counts = spark.createDataFrame([], _STORED), changes.drop("batch")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in DAILY_COUNTS.fields[1:]]
    marks = marks.unionByName(taken.select("visit_day", *nothing, F.lit(name).alias("batch")))
    # a checkpoint, since the rows come from the partitions about to be replaced
    rows = counts.withColumn("batch", F.lit(None).cast("string")).unionByName(marks).checkpoint()
    (
        rows.hint("rebalance", F.col("visit_day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("visit_day")
        .parquet(f"{folder}/counts")
    )


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """visit_day, leader, worker, done, planned, done_once, planned_once as of the last batch."""
    stored = read_if_written(spark, f"{folder}/counts", _STORED)
    if stored is None:
        return spark.createDataFrame([], DAILY_COUNTS)
    return stored.where(F.col("batch").isNull()).select(DAILY_COUNTS.fieldNames())
