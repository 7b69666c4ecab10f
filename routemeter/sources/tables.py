"""Loading the fact and dimension tables with declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routemeter.sources.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


class Tables:
    """The job's inputs, as lazy DataFrames: ``visits``, ``leader_areas``,
    ``leader_area_periods``, ``leader_phones``, ``holidays``, ``customer_groups``, ``customer_chains``,
    ``chains`` and ``delivery_receipts``.

    Frames may be given directly or come from ``loader``, which is called the
    first time a table is used, so a job lists only the files it reads."""

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """The same inputs with some tables replaced."""
        return Tables(self._loader, **{**self._frames, **frames})


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, base_dir: str, landed_visits: str | None = None) -> Tables:
    """Bind every input table found under ``base_dir`` (one Parquet dataset each).

    ``landed_visits`` names the day-partitioned visit table written by
    ``sources.landing.land_visits``; reading it instead lets run-date ranges
    prune day folders."""
    frames = {}
    if landed_visits is not None:
        from routemeter.sources.landing import read_landed

        frames["visits"] = read_landed(spark, landed_visits)
    return Tables(lambda name: read_table(spark, base_dir, name), **frames)
