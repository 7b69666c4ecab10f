"""Run-date arithmetic: sending days, reference day, period bounds and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, SUNDAY = 0, 6


def is_sending_day(run_date: Column) -> Column:
    """Reports go out Monday to Saturday."""
    return F.weekday(run_date) != SUNDAY


def is_monday(run_date: Column) -> Column:
    return F.weekday(run_date) == MONDAY


def reference_day(run_date: Column) -> Column:
    """The day reported as "yesterday": Saturday on Mondays, else the day before."""
    return F.date_sub(run_date, F.when(is_monday(run_date), F.lit(2)).otherwise(F.lit(1)))


def week_start(d: Column) -> Column:
    """Monday of the week of ``d``."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def day_label(d: Column) -> Column:
    return F.date_format(d, "dd/MM")


def week_label(monday: Column) -> Column:
    """'dd/MM a dd/MM' from Monday to Saturday."""
    return F.concat(day_label(monday), F.lit(" a "), day_label(F.date_add(monday, 5)))


def month_label(d: Column) -> Column:
    return F.date_format(d, "MM")
