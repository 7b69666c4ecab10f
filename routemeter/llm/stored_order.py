"""The order in which a table's rows were written, from its files' names and their rows.

Spark reads files by size and in parts, so the order of a stored stream is not that of the
tasks that read it."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.sources.storage import new_folder


def _file_order(path: str) -> tuple[int, str, str]:
    name = path.rsplit("/", 1)[-1]
    part = re.match(r"part-(\d+)", name)
    return int(part[1]) if part else 0, name, path


def _from_files(rows: DataFrame) -> DataFrame | None:
    """``rows`` with positions if they are all rows of some Parquet files, each once."""
    try:
        found = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None
    files = found.groupBy("_file").agg(F.count("*").alias("n"), F.max("_row").alias("last"), F.sum("_row").alias("sum")).collect()
    if any(f.last != f.n - 1 or f.sum != f.n * (f.n - 1) // 2 for f in files):
        return None
    starts, seen = [], 0
    for f in sorted(files, key=lambda f: _file_order(f["_file"])):
        starts.append((f["_file"], seen))
        seen += f.n
    first = rows.sparkSession.createDataFrame(starts, "_file string, _start long")
    return found.join(F.broadcast(first), "_file").select(*rows.columns, (F.col("_start") + F.col("_row")).alias("position"))


def with_positions(rows: DataFrame) -> DataFrame:
    """Adds ``position``, gapless from 0 in the order of the table.

    Rows that are not just those of Parquet files are written first, which settles their
    order. One row per file passes the driver."""
    found = _from_files(rows)
    if found is None:
        folder = new_folder(rows.sparkSession, "ordered")
        rows.write.parquet(folder)
        found = _from_files(rows.sparkSession.read.schema(rows.schema).parquet(folder))
    return found
