"""Adherence and active workers of any period, from stored summaries instead of visits.

Summaries are kept per area for blocks of 1, 2, 4, … days. A period is made up of few blocks,
at most two of each size: a year takes about a dozen, where its days would take 365. Blocks hold
done and planned, which add up, and a sketch of the workers' names. Sketches merge without
counting a worker twice who was active on several days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from routemeter.functions.measures import measure
from routemeter.functions.names import clean_name
from routemeter.operators.day_blocks import covering_blocks, in_blocks
from routemeter.operators.dimensions import with_area
from routemeter.plans.inputs import Inputs

#: The largest blocks have 2 ** TOP days.
TOP = 8
#: Sketches of 2 ** 14 registers are off by 0.8 percent on average.
SKETCH_BITS = 14
SUMMARIES = StructType(
    [
        StructField("level", IntegerType()),
        StructField("block", IntegerType()),
        StructField("area", StringType()),
        StructField("done", LongType()),
        StructField("planned", LongType()),
        StructField("names", BinaryType()),
    ]
)


def block_summaries(inp: Inputs) -> DataFrame:
    """The summary of every area in every block of days with eligible visits."""
    daily = with_area(inp.team, inp.tables.leader_areas, inp.settings, True, inp.area_map)
    sums = [F.sum(c).cast("long").alias(c) for c in ("done", "planned")]
    names = F.hll_sketch_agg(clean_name(F.col("worker")), F.lit(SKETCH_BITS)).alias("names")
    days = daily.groupBy("visit_day", "area").agg(*sums, names)
    return in_blocks(days, TOP).groupBy("level", "block", "area").agg(*sums, F.hll_union_agg("names").alias("names"))


def period_figures(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """start_date, end_date, area, done, planned, adherence_pct, workers for every distinct
    period (``start_date``, ``end_date`` exclusive) and area with eligible visits in it."""
    blocks = periods.select("start_date", "end_date").distinct()
    blocks = blocks.select("start_date", "end_date", F.inline(covering_blocks(F.col("start_date"), F.col("end_date"), TOP)))
    sums = blocks.join(summaries, ["level", "block"]).groupBy("start_date", "end_date", "area").agg(
        F.sum("done").alias("done"), F.sum("planned").alias("planned"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("workers")
    )
    return sums.select("start_date", "end_date", "area", *measure(), "workers")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(folder).select(SUMMARIES.fieldNames())
