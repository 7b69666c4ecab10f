"""Reading the tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routemeter.sources.columns import bind_columns
from routemeter.sources.tables import Tables


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table and bind it to the declared schema of ``name``, by the mapping
    ``columns`` from our column names to the database's (see ``bind_columns``).

    A large table should be read in parallel: give a numeric ``partition_column``
    with its bounds and a partition count, and each task reads one range."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return bind_columns(reader.load(), name, columns)


def load_jdbc_tables(
    spark: SparkSession,
    url: str,
    table_names: dict[str, str],
    properties: dict[str, str] | None = None,
    visits_partitioning: dict | None = None,
    columns: dict[str, dict[str, str]] | None = None,
) -> Tables:
    """The inputs from one database; ``table_names`` maps our names to database tables,
    and ``columns`` holds a column mapping for each table that needs one."""
    frames = {}
    for name, table in table_names.items():
        extra = visits_partitioning if name == "visits" and visits_partitioning else {}
        frames[name] = read_jdbc_table(spark, url, table, name, properties, columns=(columns or {}).get(name), **extra)
    return Tables(**frames)
