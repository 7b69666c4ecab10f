"""Results of loop steps as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routemeter.sources.storage import new_folder


def written(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read back.

    A checkpoint cuts the lineage as well, but keeps the planner's estimate of its size. In a
    loop of joins these estimates multiply: they double their digits each time, until
    planning takes longer than the work. A table has the size of its files."""
    folder = new_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
