"""Arrow batches in parts, so that a task holds few texts as Python objects at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 256


def give_back_memory() -> None:
    """Return freed memory to the machine. Arrow and the C library keep it otherwise, and a
    worker that waits for its next task would hold it from all others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        give_back_memory()


@contextmanager
def small_transfers(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs that run within this block hand rows to Python in batches of at most ``rows``.

    Executors hold a batch on both sides, which for long texts is most of their memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)
