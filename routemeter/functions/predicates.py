"""Which visit rows count, and how."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routemeter.settings import Settings


def on_route(off_route: Column, settings: Settings) -> Column:
    """True for a NULL flag or one that, spaces trimmed, equals the on-route value
    ignoring case and accents ('Não', ' NÃO ', 'nao'); the empty string is off route."""
    same = F.collate(F.trim(off_route), "UNICODE_CI_AI") == F.lit(settings.on_route_value)
    return off_route.isNull() | F.coalesce(same, F.lit(False))


def is_done(checkin_type: Column, settings: Settings) -> Column:
    """True when the check-in type is one of the valid ones, compared exactly."""
    return F.coalesce(checkin_type.isin(*settings.valid_checkins), F.lit(False))


def done_count(checkin_type: Column, settings: Settings) -> Column:
    """Aggregate: rows with a valid check-in."""
    return F.count(F.when(is_done(checkin_type, settings), F.lit(1))).cast("long")


def planned_count(visit_id: Column) -> Column:
    """Aggregate: rows with a visit id; repeated rows count each time."""
    return F.count(visit_id).cast("long")
