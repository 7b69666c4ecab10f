"""Customer code parsed from free store text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routemeter.settings import Settings

_ASCII_DIGITS = r"^[0-9]+\z"


def customer_code(point_of_sale: Column, settings: Settings) -> Column:
    """The text before the first '-', spaces trimmed, as an int when it is ASCII
    digits within int range; otherwise the unknown-customer code."""
    head = F.trim(F.substring_index(point_of_sale, "-", 1))
    parsed = F.when(head.rlike(_ASCII_DIGITS), head.try_cast("int"))
    return F.coalesce(parsed, F.lit(settings.unknown_customer_code)).cast("int")
