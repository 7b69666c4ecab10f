"""Binding a source that uses its own column names to the declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.sources.schemas import SCHEMAS
from routemeter.sources.tables import Tables


def bind_columns(source: DataFrame, name: str, columns: dict[str, str] | None = None) -> DataFrame:
    """``source`` as the table ``name``, with its declared column names and types.

    ``columns`` maps our columns to the source's, whose case doesn't matter. A column
    that the mapping leaves out is NULL in every row, and source columns that nothing
    is mapped to are dropped. Without a mapping the source has our names. Values and
    repeated rows stay as they are."""
    fields = SCHEMAS[name].fields
    if columns is None:
        columns = {f.name: f.name for f in fields}
    if unknown := sorted(set(columns) - {f.name for f in fields}):
        raise ValueError(f"table {name} has no column {', '.join(unknown)}")
    found = {c.lower(): c for c in source.columns}
    if missing := [c for c in columns.values() if c.lower() not in found]:
        raise ValueError(f"the source of {name} has no column {', '.join(missing)}")

    def bound(column: str):
        quoted = found[columns[column].lower()].replace("`", "``")
        return F.col(f"`{quoted}`")

    return source.select(
        *[(bound(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    )


def bind_tables(sources: dict[str, DataFrame], columns: dict[str, dict[str, str]] | None = None) -> Tables:
    """The jobs' inputs from one source per table, each with its own mapping if it has one."""
    return Tables(**{name: bind_columns(df, name, (columns or {}).get(name)) for name, df in sources.items()})
