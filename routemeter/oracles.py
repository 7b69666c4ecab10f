"""Reference SQL for the queries that SQL can state, by query name."""

from __future__ import annotations

from routemeter.plans import oracle_sql as q

ORACLE_SQL: dict[str, str] = {
    "eligible_visits": q.EXPECTED_ELIGIBLE_VISITS_SQL,
    "overall_adherence": q.EXPECTED_OVERALL_ADHERENCE_SQL,
    "area_adherence": q.EXPECTED_AREA_ADHERENCE_SQL,
    "leader_worker_adherence": q.EXPECTED_LEADER_WORKER_ADHERENCE_SQL,
    "area_worker_adherence": q.EXPECTED_AREA_WORKER_ADHERENCE_SQL,
    "store_codes": q.EXPECTED_STORE_CODES_SQL,
    "key_unit_adherence": q.EXPECTED_KEY_UNIT_ADHERENCE_SQL,
    "daily_worker_counts": q.EXPECTED_DAILY_WORKER_COUNTS_SQL,
    "daily_customer_counts": q.EXPECTED_DAILY_CUSTOMER_COUNTS_SQL,
    "leader_phone_e164": q.EXPECTED_LEADER_PHONE_E164_SQL,
    "leader_roster": q.EXPECTED_LEADER_ROSTER_SQL,
    "checkin_type_profile": q.EXPECTED_CHECKIN_TYPE_PROFILE_SQL,
    "off_route_values": q.EXPECTED_OFF_ROUTE_VALUES_SQL,
    "single_area_adherence": q.EXPECTED_SINGLE_AREA_ADHERENCE_SQL,
    "leader_adherence": q.EXPECTED_LEADER_ADHERENCE_SQL,
    "key_group_adherence": q.EXPECTED_KEY_GROUP_ADHERENCE_SQL,
    "key_chain_adherence": q.EXPECTED_KEY_CHAIN_ADHERENCE_SQL,
    "group_adherence_all": q.EXPECTED_GROUP_ADHERENCE_ALL_SQL,
    "chain_adherence_all": q.EXPECTED_CHAIN_ADHERENCE_ALL_SQL,
    "customer_adherence": q.EXPECTED_CUSTOMER_ADHERENCE_SQL,
    "overall_daily_history": q.EXPECTED_OVERALL_DAILY_HISTORY_SQL,
    "area_month_adherence": q.EXPECTED_AREA_MONTH_ADHERENCE_SQL,
    "worker_month_adherence": q.EXPECTED_WORKER_MONTH_ADHERENCE_SQL,
    "holiday_visits": q.EXPECTED_HOLIDAY_VISITS_SQL,
    "daily_visit_audit": q.EXPECTED_DAILY_VISIT_AUDIT_SQL,
    "unmapped_leaders": q.EXPECTED_UNMAPPED_LEADERS_SQL,
    "unparsed_store_codes": q.EXPECTED_UNPARSED_STORE_CODES_SQL,
    "unknown_customer_codes": q.EXPECTED_UNKNOWN_CUSTOMER_CODES_SQL,
    "repeated_visit_ids": q.EXPECTED_REPEATED_VISIT_IDS_SQL,
    "leaders_in_several_areas": q.EXPECTED_LEADERS_IN_SEVERAL_AREAS_SQL,
    "low_adherence_workers": q.EXPECTED_LOW_ADHERENCE_WORKERS_SQL,
    "workers_in_several_areas": q.EXPECTED_WORKERS_IN_SEVERAL_AREAS_SQL,
    "customers_in_several_groups": q.EXPECTED_CUSTOMERS_IN_SEVERAL_GROUPS_SQL,
    "leaders_without_phone": q.EXPECTED_LEADERS_WITHOUT_PHONE_SQL,
    "area_scorecard": q.EXPECTED_AREA_SCORECARD_SQL,
    "worker_scorecard": q.EXPECTED_WORKER_SCORECARD_SQL,
    "late_row_impact": q.EXPECTED_LATE_ROW_IMPACT_SQL,
    "recipients": q.EXPECTED_RECIPIENTS_SQL,
    "leader_month_adherence": q.EXPECTED_LEADER_MONTH_ADHERENCE_SQL,
    "board_area_scorecard": q.EXPECTED_BOARD_AREA_SCORECARD_SQL,
    "unit_scorecard": q.EXPECTED_UNIT_SCORECARD_SQL,
    "board_unit_scorecard": q.EXPECTED_BOARD_UNIT_SCORECARD_SQL,
    "adherence_change_drivers": q.EXPECTED_ADHERENCE_CHANGE_DRIVERS_SQL,
    "missed_stores": q.EXPECTED_MISSED_STORES_SQL,
    "visits_upsert": q.EXPECTED_VISITS_UPSERT_SQL,
    "leader_area_periods_update": q.EXPECTED_LEADER_AREA_PERIODS_UPDATE_SQL,
    "area_restatement": q.EXPECTED_AREA_RESTATEMENT_SQL,
    "daily_counts_update": q.EXPECTED_DAILY_COUNTS_UPDATE_SQL,
    "worker_bad_runs": q.EXPECTED_WORKER_BAD_RUNS_SQL,
    "checkin_bursts": q.EXPECTED_CHECKIN_BURSTS_SQL,
    "leader_name_repairs": q.EXPECTED_LEADER_NAME_REPAIRS_SQL,
}
