"""The adherence measure and its display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands of the month figure: below 70 red, below 90 yellow, else green.
RED, YELLOW, GREEN = "❌", "🟡", "✅"
# Shown in place of a missing percentage.
DASH = "—"


def adherence_pct(done: Column, planned: Column) -> Column:
    """done / planned * 100 in double, then rounded to two places; NULL when
    nothing was planned."""
    ratio = F.try_divide(done.cast("double"), planned.cast("double")) * F.lit(100.0)
    return ratio.try_cast("decimal(10,2)")


def measure(done: str = "done", planned: str = "planned") -> list[Column]:
    """done, planned and adherence_pct columns from two count columns."""
    d, p = F.col(done).cast("long"), F.col(planned).cast("long")
    return [d.alias("done"), p.alias("planned"), adherence_pct(d, p).alias("adherence_pct")]


def pct_text(pct: Column) -> Column:
    """One decimal and '%', or a dash for NULL. The two-decimal value is read as the
    nearest double and rounded correctly, exact ties to even (12.25 -> 12.2%)."""
    shown = F.regexp_replace(F.format_number(pct.cast("double"), 1), ",", "")
    return F.coalesce(F.concat(shown, F.lit("%")), F.lit(DASH))


def band(pct: Column) -> Column:
    """Band of a two-decimal percentage, judged before display rounding."""
    return F.when(pct < 70, F.lit(RED)).when(pct < 90, F.lit(YELLOW)).when(pct.isNotNull(), F.lit(GREEN))


def banded_pct_text(pct: Column) -> Column:
    """pct_text followed by a space and the band; just a dash for NULL."""
    return F.coalesce(F.concat(pct_text(pct), F.lit(" "), band(pct)), F.lit(DASH))
