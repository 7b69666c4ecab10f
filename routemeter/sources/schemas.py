"""Declared schemas of the input tables.

Every column is nullable and no key is assumed unique; cleaning belongs to
the reports, not to the load.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


VISITS = _schema(
    ("visit_id", LongType()),
    ("visit_ts", TimestampNTZType()),
    ("checkin_type", StringType()),
    ("off_route", StringType()),
    ("worker", StringType()),
    ("leader", StringType()),
    ("point_of_sale", StringType()),
    ("synced_at", TimestampNTZType()),
)
LEADER_AREAS = _schema(("leader", StringType()), ("area", StringType()))
LEADER_AREA_PERIODS = _schema(
    ("leader", StringType()), ("area", StringType()), ("valid_from", DateType()), ("valid_to", DateType())
)
LEADER_PHONES = _schema(("leader", StringType()), ("phone", StringType()))
HOLIDAYS = _schema(("holiday", DateType()), ("holiday_name", StringType()))
CUSTOMER_GROUPS = _schema(("customer_code", LongType()), ("group_name", StringType()))
CUSTOMER_CHAINS = _schema(("customer_code", LongType()), ("chain_code", LongType()))
CHAINS = _schema(("chain_code", LongType()), ("chain_name", StringType()))
DELIVERY_RECEIPTS = _schema(
    ("run_date", DateType()),
    ("seq", IntegerType()),
    ("part_no", IntegerType()),
    ("ok", BooleanType()),
    ("sent_at", TimestampNTZType()),
)

# Visits as landed: every column of the source plus the visit day.
LANDED_VISITS = StructType(VISITS.fields + [StructField("visit_day", DateType(), True)])

SCHEMAS = {
    "visits": VISITS,
    "leader_areas": LEADER_AREAS,
    "leader_area_periods": LEADER_AREA_PERIODS,
    "leader_phones": LEADER_PHONES,
    "holidays": HOLIDAYS,
    "customer_groups": CUSTOMER_GROUPS,
    "customer_chains": CUSTOMER_CHAINS,
    "chains": CHAINS,
    "delivery_receipts": DELIVERY_RECEIPTS,
}
