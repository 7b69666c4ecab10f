"""Name cleaning shared by every grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text (Java's White_Space class).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove Unicode white space at both ends, as a person would read the name."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_name(c: Column) -> Column:
    """Stripped name, NULL when nothing is left."""
    return F.nullif(strip_spaces(c), F.lit(""))


def label_or(c: Column, default: str) -> Column:
    """Stripped name, or ``default`` when NULL or blank."""
    return F.coalesce(clean_name(c), F.lit(default))
