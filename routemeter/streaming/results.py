"""Result tables that a stream keeps up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routemeter.sources.storage import read_if_written, shared_dir


def replace_rows(rows: DataFrame, touched: DataFrame, table: str, keys: list[str], by: str) -> None:
    """Replace the rows of ``table`` whose ``keys`` are in ``touched`` by ``rows``.

    The table is partitioned by column ``by``, which ``touched`` holds as well; only its
    partitions are written. Doing it again leaves the same table."""
    spark = rows.sparkSession
    shared_dir(spark)
    schema = rows.schema
    touched = touched.select(*dict.fromkeys([*keys, by])).distinct().checkpoint()
    parts = touched.select(by).distinct()
    present = read_if_written(spark, table, schema)
    if present is not None:
        others = present.join(parts, by, "left_semi").join(touched, keys, "left_anti").where(F.col(_marked(schema, by)).isNotNull())
        rows = rows.unionByName(others.select(rows.columns))
    # a partition that lost its last row still needs one to be replaced
    marks = parts.select(*[F.col(by) if f.name == by else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    # a checkpoint, since other rows come from the partitions about to be replaced
    (
        rows.unionByName(marks)
        .checkpoint()
        .hint("rebalance", F.col(by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(table)
    )


def read_rows(spark: SparkSession, table: str, schema: StructType, by: str) -> DataFrame:
    """The table's rows; none if the stream never brought any."""
    found = read_if_written(spark, table, schema)
    return spark.createDataFrame([], schema) if found is None else found.where(F.col(_marked(schema, by)).isNotNull())


def _marked(schema: StructType, by: str) -> str:
    """The first column besides ``by``: null only in rows that keep a partition in place."""
    return next(f.name for f in schema.fields if f.name != by)
