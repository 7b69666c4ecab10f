"""Live tables: the drained result equals the batch figures, whatever the order of arrival,
and a restart neither loses nor repeats anything."""

from __future__ import annotations

import random

from routemeter import jobs
from routemeter.plans.oracle_sql import ELIGIBLE_ROWS_SQL, STORE_CODE_SQL
from routemeter.settings import Settings
from routemeter.sources.schemas import HOLIDAYS, VISITS
from routemeter.streaming import store_alerts

from compare import assert_same_rows
from tables import D, visit

MISSED_RUNS_SQL = ELIGIBLE_ROWS_SQL + f"""
, v AS (
  SELECT {STORE_CODE_SQL.format(c="point_of_sale")} AS customer_code, visit_day, is_done, is_planned, leader
  FROM e WHERE visit_ts <= synced_at
),
d AS (
  SELECT customer_code, visit_day, bool_or(is_done) AS done,
         COALESCE(list_sort(list(DISTINCT leader) FILTER (is_planned AND leader IS NOT NULL)), []) AS leaders
  FROM v WHERE customer_code <> 99999 AND (is_done OR is_planned) GROUP BY ALL
),
r AS (
  SELECT *, count(*) FILTER (done) OVER (PARTITION BY customer_code ORDER BY visit_day) AS run FROM d
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY customer_code, run ORDER BY visit_day) AS nth FROM r WHERE NOT done
)
SELECT customer_code, min(visit_day) AS first_missed_day, max(visit_day) FILTER (nth = 3) AS alert_day, count(*) AS missed_days,
       (SELECT min(r.visit_day) FROM r WHERE r.done AND r.customer_code = n.customer_code AND r.run = n.run + 1) AS recovered_day,
       any_value(leaders) FILTER (nth = 3) AS leaders
FROM n GROUP BY customer_code, run HAVING count(*) >= 3
"""


def test_store_alerts_equal_sql(spark, sf001):
    assert_same_rows(jobs.missed_store_alerts(spark, sf001), sf001, MISSED_RUNS_SQL)


def test_late_visits_correct_alerts(spark, tmp_path):
    holidays, source = spark.createDataFrame([(D(2026, 10, 5), "x")], HOLIDAYS), f"{tmp_path}/visits"

    def arrive(*rows):
        spark.createDataFrame(list(rows), VISITS).coalesce(1).write.mode("append").parquet(source)
        days = store_alerts.customer_days(spark.readStream.schema(VISITS).parquet(source), holidays, Settings())
        for _ in range(2):  # the second time as a restart without news
            store_alerts.start_store_alerts(days, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        found = store_alerts.read_alerts(spark, f"{tmp_path}/alerts").collect()
        return sorted((r.customer_code, r.first_missed_day.day, r.alert_day.day, r.missed_days, r.recovered_day and r.recovered_day.day, r.leaders) for r in found)

    def missed(day, store=10, leader="L1"):
        return visit(day, f"2026-10-{day:02}", None, pos=f"{store} - LOJA", leader=leader)

    assert arrive(missed(1), missed(2), missed(5), missed(2, leader=None)) == []  # the 5th is a holiday
    assert arrive(missed(7, leader="L2"), missed(8), missed(1, 11)) == [(10, 1, 7, 4, None, ["L2"])]
    late = visit(9, "2026-10-09", pos="10 - LOJA")
    assert arrive(late, late) == [(10, 1, 7, 4, 9, ["L2"])]
    assert arrive(visit(3, "2026-10-03", pos="10 - LOJA")) == []  # two runs of two days
