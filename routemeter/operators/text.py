"""Ordering and ordered string aggregation for scorecards and reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from routemeter.settings import Settings

# Rank of areas outside the preferred order, which follow it.
_UNLISTED = 10_000


def area_order_keys(area: Column, settings: Settings) -> list[Column]:
    """Preferred areas first (matched lower-cased), then the rest by lower-cased
    name, ties by name."""
    prefs = F.array(*[F.lit(a.lower()) for a in settings.area_order])
    idx = F.array_position(prefs, F.lower(area))
    return [F.when(idx > 0, idx).otherwise(F.lit(_UNLISTED)).cast("long"), F.lower(area), area]


def position(partition: list[str], order: list[Column]) -> Column:
    """1-based position within ``partition`` in ``order``."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int")


def ordered_join(order: list[Column], text: Column, sep: str) -> Column:
    """Aggregate: the texts of a group joined by ``sep`` in ``order``.

    collect_list has no order of its own, so the texts travel in structs led by
    the order keys and the array is sorted before it is joined."""
    keys = [c.alias(f"k{i}") for i, c in enumerate(order)]
    items = F.array_sort(F.collect_list(F.struct(*keys, text.alias("text"))))
    return F.array_join(F.transform(items, lambda x: x["text"]), sep)
