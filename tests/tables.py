"""Small hand-made input tables for plan tests; all names and phones are made up."""

from __future__ import annotations

from datetime import date, datetime

from routemeter.sources.schemas import SCHEMAS
from routemeter.sources.tables import Tables


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of tuples; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return Tables(**frames)


def ts(d: str, hour: int = 9) -> datetime:
    y, m, dd = map(int, d.split("-"))
    return datetime(y, m, dd, hour)


def visit(vid, day, checkin="Manual", off="Não", worker="Ana", leader="L1", pos="10 - LOJA", synced=None, hour=9):
    when = ts(day, hour) if day else None
    return (vid, when, checkin, off, worker, leader, pos, synced or (when or datetime(2026, 1, 1)))


D = date
