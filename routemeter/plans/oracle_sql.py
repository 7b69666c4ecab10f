"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each statement reads the input tables as views under their own names, for the
default run date (Monday 2026-11-23: day 11-21, week 11-16 to 11-21, month
11-01 to 11-22), and is written the plain way, joining raw visits to the
dimensions before aggregating, so it checks the pre-aggregated plans
independently. Percentages go through text before the decimal cast, which
rounds the shortest decimal form of the double half up, as Spark does.
"""

# Eligible visit rows with their flags, over the whole table.
ELIGIBLE_ROWS_SQL = """
WITH h AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
e AS (
  SELECT v.*, CAST(v.visit_ts AS DATE) AS visit_day,
         COALESCE(v.checkin_type IN ('Manual', 'Manual e GPS'), FALSE) AS is_done,
         v.visit_id IS NOT NULL AS is_planned
  FROM visits v
  WHERE v.visit_ts IS NOT NULL
    AND (v.off_route IS NULL OR lower(strip_accents(trim(v.off_route))) = 'nao')
    AND CAST(v.visit_ts AS DATE) NOT IN (SELECT holiday FROM h)
),
p AS (
  SELECT 'day' AS period, DATE '2026-11-21' AS start_date, DATE '2026-11-22' AS end_date
  UNION ALL SELECT 'week', DATE '2026-11-16', DATE '2026-11-22'
  UNION ALL SELECT 'month', DATE '2026-11-01', DATE '2026-11-23'
),
ep AS (SELECT p.period, e.* FROM e JOIN p ON e.visit_day >= p.start_date AND e.visit_day < p.end_date),
la AS (
  SELECT leader, COALESCE(NULLIF(regexp_replace(area, '^\\s+|\\s+$', '', 'g'), ''), 'Não Identificada') AS area
  FROM leader_areas
)
"""

PCT = "CAST(CAST(CAST({d} AS DOUBLE) / NULLIF({p}, 0) * 100 AS VARCHAR) AS DECIMAL(10,2))"
MEASURE = (
    "CAST(count(CASE WHEN is_done THEN 1 END) AS BIGINT) AS done, "
    "CAST(count(visit_id) AS BIGINT) AS planned, "
    + PCT.format(d="count(CASE WHEN is_done THEN 1 END)", p="count(visit_id)")
    + " AS adherence_pct"
)

EXPECTED_ELIGIBLE_VISITS_SQL = ELIGIBLE_ROWS_SQL + """
SELECT visit_id, visit_ts, visit_day, checkin_type, off_route, worker, leader, point_of_sale, synced_at,
       is_done, is_planned
FROM e
"""

EXPECTED_OVERALL_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
SELECT p.period, p.start_date, p.end_date,
       CAST(count(CASE WHEN ep.is_done THEN 1 END) AS BIGINT) AS done,
       CAST(count(ep.visit_id) AS BIGINT) AS planned,
       {PCT.format(d="count(CASE WHEN ep.is_done THEN 1 END)", p="count(ep.visit_id)")} AS adherence_pct
FROM p LEFT JOIN ep ON ep.period = p.period
GROUP BY p.period, p.start_date, p.end_date
"""

EXPECTED_AREA_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT ep.period, COALESCE(la.area, 'Não Identificada') AS area, ep.is_done, ep.visit_id
  FROM ep LEFT JOIN la ON la.leader = ep.leader
)
SELECT period, area, {MEASURE},
       CAST(row_number() OVER (PARTITION BY period ORDER BY area COLLATE C) AS INTEGER) AS position
FROM a GROUP BY period, area
"""

EXPECTED_LEADER_WORKER_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
SELECT period, leader, NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker, {MEASURE}
FROM ep WHERE period IN ('day', 'month')
GROUP BY ALL
"""

EXPECTED_AREA_WORKER_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT ep.period, la.area, NULLIF(regexp_replace(ep.worker, '^\\s+|\\s+$', '', 'g'), '') AS worker,
         ep.is_done, ep.visit_id
  FROM ep JOIN la ON la.leader = ep.leader
  WHERE ep.period IN ('day', 'month')
)
SELECT period, area, worker, {MEASURE} FROM a GROUP BY period, area, worker
"""

STORE_CODE_SQL = (
    "CASE WHEN regexp_full_match(trim(split_part({c}, '-', 1)), '[0-9]+') "
    "AND CAST(trim(split_part({c}, '-', 1)) AS HUGEINT) <= 2147483647 "
    "THEN CAST(trim(split_part({c}, '-', 1)) AS INTEGER) ELSE 99999 END"
)

EXPECTED_STORE_CODES_SQL = f"""
SELECT point_of_sale, {STORE_CODE_SQL.format(c="point_of_sale")} AS customer_code
FROM (SELECT DISTINCT point_of_sale FROM visits)
"""

EXPECTED_KEY_UNIT_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep),
u AS (
  SELECT g.group_name AS unit, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_groups g ON g.customer_code = c.customer_code
  WHERE g.group_name IN ('Grupo Mandacaru', 'Grupo Tucunaré', 'Grupo Jatobá', 'Rede Tucano', 'Cliente Sem Cadastro')
  UNION ALL
  SELECT ch.chain_name, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_chains cc ON cc.customer_code = c.customer_code
         JOIN chains ch ON ch.chain_code = cc.chain_code
  WHERE ch.chain_name IN ('Rede Tucano', 'Rede Arara', 'Rede Carcará')
)
SELECT period, unit, {MEASURE},
       CAST(row_number() OVER (PARTITION BY period ORDER BY count(visit_id) DESC, unit COLLATE C) AS INTEGER)
         AS position
FROM u GROUP BY period, unit
"""

EXPECTED_DAILY_WORKER_COUNTS_SQL = ELIGIBLE_ROWS_SQL + """
SELECT visit_day, leader, NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker,
       CAST(count(CASE WHEN is_done THEN 1 END) AS BIGINT) AS done, CAST(count(visit_id) AS BIGINT) AS planned
FROM e GROUP BY ALL
"""

EXPECTED_DAILY_CUSTOMER_COUNTS_SQL = ELIGIBLE_ROWS_SQL + f"""
SELECT visit_day, {STORE_CODE_SQL.format(c="point_of_sale")} AS customer_code,
       CAST(count(CASE WHEN is_done THEN 1 END) AS BIGINT) AS done, CAST(count(visit_id) AS BIGINT) AS planned
FROM e GROUP BY ALL
"""

PHONE_SQL = """CASE WHEN starts_with({s}, '+') THEN {s}
  WHEN starts_with({d}, '55') THEN '+' || {d}
  WHEN length({d}) IN (10, 11) THEN '+55' || {d}
  WHEN length({d}) > 0 THEN '+' || {d} ELSE '' END"""
_COMPACT = "regexp_replace(regexp_replace(COALESCE({c}, ''), '^\\s+|\\s+$', '', 'g'), '[ ()-]', '', 'g')"


def phone_sql(column: str) -> str:
    s = _COMPACT.format(c=column)
    return PHONE_SQL.format(s=s, d=f"regexp_replace({s}, '[^0-9]', '', 'g')")


EXPECTED_LEADER_PHONE_E164_SQL = f"""
SELECT leader, phone, {phone_sql("phone")} AS phone_e164 FROM leader_phones
"""

EXPECTED_LEADER_ROSTER_SQL = f"""
SELECT leader, area, phone,
  CASE lower(regexp_replace(area, '^\\s+|\\s+$', '', 'g')) WHEN 'merchan' THEN 'general'
       WHEN 'diretoria' THEN 'board' ELSE 'area' END AS role,
  {phone_sql("phone")} AS phone_e164
FROM (SELECT DISTINCT a.leader, a.area, p.phone
      FROM leader_areas a LEFT JOIN leader_phones p ON p.leader = a.leader)
"""

EXPECTED_CHECKIN_TYPE_PROFILE_SQL = """
SELECT checkin_type, COALESCE(checkin_type IN ('Manual', 'Manual e GPS'), FALSE) AS counts_as_done,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(visit_id) AS BIGINT) AS n_planned
FROM visits GROUP BY checkin_type
"""

EXPECTED_OFF_ROUTE_VALUES_SQL = """
SELECT off_route, (off_route IS NULL OR lower(strip_accents(trim(off_route))) = 'nao') AS on_route,
       CAST(count(*) AS BIGINT) AS n_rows
FROM visits GROUP BY off_route
"""

EXPECTED_SINGLE_AREA_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT ep.period, ep.is_done, ep.visit_id
  FROM ep LEFT JOIN la ON la.leader = ep.leader
  WHERE COALESCE(la.area, 'Não Identificada') = 'Grandes Redes'
)
SELECT p.period, 'Grandes Redes' AS area,
       CAST(count(CASE WHEN a.is_done THEN 1 END) AS BIGINT) AS done,
       CAST(count(a.visit_id) AS BIGINT) AS planned,
       {PCT.format(d="count(CASE WHEN a.is_done THEN 1 END)", p="count(a.visit_id)")} AS adherence_pct
FROM p LEFT JOIN a ON a.period = p.period
WHERE p.period IN ('day', 'month')
GROUP BY p.period
"""

EXPECTED_LEADER_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT ep.period, ep.leader, COALESCE(la.area, 'Não Identificada') AS area, ep.is_done, ep.visit_id
  FROM ep LEFT JOIN la ON la.leader = ep.leader
)
SELECT period, leader, area, {MEASURE} FROM a GROUP BY period, leader, area
"""

EXPECTED_KEY_GROUP_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep),
u AS (
  SELECT g.group_name AS unit, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_groups g ON g.customer_code = c.customer_code
  WHERE g.group_name IN ('Grupo Mandacaru', 'Grupo Tucunaré', 'Grupo Jatobá', 'Rede Tucano', 'Cliente Sem Cadastro')
    AND c.period IN ('week', 'month')
)
SELECT period, unit, {MEASURE} FROM u GROUP BY period, unit
"""

EXPECTED_KEY_CHAIN_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep),
u AS (
  SELECT ch.chain_name AS unit, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_chains cc ON cc.customer_code = c.customer_code
         JOIN chains ch ON ch.chain_code = cc.chain_code
  WHERE ch.chain_name IN ('Rede Tucano', 'Rede Arara', 'Rede Carcará')
)
SELECT period, unit, {MEASURE} FROM u GROUP BY period, unit
"""

EXPECTED_GROUP_ADHERENCE_ALL_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep WHERE period = 'month'),
u AS (
  SELECT g.group_name, c.is_done, c.visit_id
  FROM c JOIN customer_groups g ON g.customer_code = c.customer_code
  WHERE g.group_name IS NOT NULL
)
SELECT group_name, {MEASURE} FROM u GROUP BY group_name
"""

EXPECTED_CHAIN_ADHERENCE_ALL_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep WHERE period = 'month'),
u AS (
  SELECT ch.chain_name, c.is_done, c.visit_id
  FROM c JOIN customer_chains cc ON cc.customer_code = c.customer_code
         JOIN chains ch ON ch.chain_code = cc.chain_code
  WHERE ch.chain_name IS NOT NULL
)
SELECT chain_name, {MEASURE} FROM u GROUP BY chain_name
"""

EXPECTED_CUSTOMER_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
SELECT {STORE_CODE_SQL.format(c="point_of_sale")} AS customer_code, {MEASURE}
FROM ep WHERE period = 'month' GROUP BY ALL
"""

EXPECTED_OVERALL_DAILY_HISTORY_SQL = ELIGIBLE_ROWS_SQL + f"""
SELECT visit_day, {MEASURE} FROM e GROUP BY visit_day
"""

EXPECTED_AREA_MONTH_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT CAST(date_trunc('month', e.visit_day) AS DATE) AS month, COALESCE(la.area, 'Não Identificada') AS area,
         e.is_done, e.visit_id
  FROM e LEFT JOIN la ON la.leader = e.leader
)
SELECT month, area, {MEASURE} FROM a GROUP BY month, area
"""

EXPECTED_WORKER_MONTH_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT CAST(date_trunc('month', e.visit_day) AS DATE) AS month, la.area,
         NULLIF(regexp_replace(e.worker, '^\\s+|\\s+$', '', 'g'), '') AS worker, e.is_done, e.visit_id
  FROM e JOIN la ON la.leader = e.leader
)
SELECT month, area, worker, {MEASURE} FROM a GROUP BY month, area, worker
"""

EXPECTED_HOLIDAY_VISITS_SQL = """
WITH on_route AS (
  SELECT *, (off_route IS NULL OR lower(strip_accents(trim(off_route))) = 'nao') AS ok FROM visits
)
SELECT h.holiday, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(CASE WHEN ok THEN 1 END) AS BIGINT) AS on_route_rows,
       CAST(count(CASE WHEN ok AND checkin_type IN ('Manual', 'Manual e GPS') THEN 1 END) AS BIGINT) AS done,
       CAST(count(CASE WHEN ok AND visit_id IS NOT NULL THEN 1 END) AS BIGINT) AS planned
FROM (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL) h
JOIN on_route v ON CAST(v.visit_ts AS DATE) = h.holiday
GROUP BY h.holiday
"""

EXPECTED_DAILY_VISIT_AUDIT_SQL = """
WITH v AS (
  SELECT *, CAST(visit_ts AS DATE) AS visit_day,
         (off_route IS NULL OR lower(strip_accents(trim(off_route))) = 'nao') AS ok
  FROM visits WHERE visit_ts IS NOT NULL
), d AS (
  SELECT visit_day, count(*) AS n_rows, count(CASE WHEN visit_id IS NULL THEN 1 END) AS null_ids,
         count(CASE WHEN NOT ok THEN 1 END) AS off_route_rows, count(CASE WHEN ok THEN 1 END) AS eligible,
         count(CASE WHEN ok AND checkin_type IN ('Manual', 'Manual e GPS') THEN 1 END) AS done,
         count(CASE WHEN ok AND visit_id IS NOT NULL THEN 1 END) AS planned
  FROM v GROUP BY visit_day
)
SELECT d.visit_day, CAST(n_rows AS BIGINT) AS n_rows, CAST(null_ids AS BIGINT) AS null_ids,
       CAST(off_route_rows AS BIGINT) AS off_route_rows, h.holiday IS NOT NULL AS is_holiday,
       CAST(CASE WHEN h.holiday IS NULL THEN eligible ELSE 0 END AS BIGINT) AS eligible,
       CAST(CASE WHEN h.holiday IS NULL THEN done ELSE 0 END AS BIGINT) AS done,
       CAST(CASE WHEN h.holiday IS NULL THEN planned ELSE 0 END AS BIGINT) AS planned
FROM d LEFT JOIN (SELECT DISTINCT holiday FROM holidays) h ON h.holiday = d.visit_day
"""

EXPECTED_UNMAPPED_LEADERS_SQL = """
SELECT leader, CAST(count(*) AS BIGINT) AS n_rows, min(CAST(visit_ts AS DATE)) AS first_day,
       max(CAST(visit_ts AS DATE)) AS last_day
FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM leader_areas a WHERE a.leader = v.leader)
GROUP BY leader
"""

EXPECTED_UNPARSED_STORE_CODES_SQL = f"""
SELECT point_of_sale, CAST(count(*) AS BIGINT) AS n_rows
FROM visits
WHERE {STORE_CODE_SQL.format(c="point_of_sale")} = 99999
GROUP BY point_of_sale
"""

EXPECTED_UNKNOWN_CUSTOMER_CODES_SQL = f"""
SELECT {STORE_CODE_SQL.format(c="point_of_sale")} AS customer_code, CAST(count(*) AS BIGINT) AS n_rows
FROM visits
GROUP BY ALL
HAVING customer_code NOT IN (SELECT customer_code FROM customer_groups WHERE customer_code IS NOT NULL)
   AND customer_code NOT IN (SELECT customer_code FROM customer_chains WHERE customer_code IS NOT NULL)
"""

EXPECTED_REPEATED_VISIT_IDS_SQL = """
SELECT visit_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (visit_id, visit_ts, checkin_type, off_route, worker, leader, point_of_sale, synced_at))
            AS BIGINT) AS n_versions,
       min(synced_at) AS first_synced, max(synced_at) AS last_synced
FROM visits WHERE visit_id IS NOT NULL
GROUP BY visit_id HAVING count(*) >= 2
"""

EXPECTED_LEADERS_IN_SEVERAL_AREAS_SQL = """
SELECT leader, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT area)) AS areas
FROM (SELECT leader, COALESCE(NULLIF(regexp_replace(area, '^\\s+|\\s+$', '', 'g'), ''), 'Não Identificada') AS area
      FROM leader_areas WHERE leader IS NOT NULL)
GROUP BY leader HAVING count(DISTINCT area) >= 2
"""

_AREA_WORKER_MONTH = ELIGIBLE_ROWS_SQL + f"""
, aw AS (
  SELECT la.area, NULLIF(regexp_replace(ep.worker, '^\\s+|\\s+$', '', 'g'), '') AS worker, ep.is_done, ep.visit_id
  FROM ep JOIN la ON la.leader = ep.leader
  WHERE ep.period = 'month'
), m AS (SELECT area, worker, {MEASURE} FROM aw GROUP BY area, worker)
"""

EXPECTED_LOW_ADHERENCE_WORKERS_SQL = _AREA_WORKER_MONTH + """
SELECT area, worker, done, planned, adherence_pct FROM m
WHERE worker IS NOT NULL AND planned > 0 AND adherence_pct < 70
"""

EXPECTED_WORKERS_IN_SEVERAL_AREAS_SQL = _AREA_WORKER_MONTH + """
SELECT worker, CAST(count(*) AS BIGINT) AS n_areas, list_sort(list(area)) AS areas,
       CAST(sum(planned) AS BIGINT) AS planned
FROM m WHERE worker IS NOT NULL GROUP BY worker HAVING count(*) >= 2
"""

EXPECTED_CUSTOMERS_IN_SEVERAL_GROUPS_SQL = """
WITH g AS (
  SELECT customer_code, count(*) AS n, list_sort(list(DISTINCT group_name) FILTER (WHERE group_name IS NOT NULL)) AS names
  FROM customer_groups GROUP BY customer_code
), c AS (
  SELECT customer_code, count(*) AS n, list_sort(list(DISTINCT chain_code) FILTER (WHERE chain_code IS NOT NULL)) AS codes
  FROM customer_chains GROUP BY customer_code
)
SELECT COALESCE(g.customer_code, c.customer_code) AS customer_code,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS group_rows, CAST(COALESCE(c.n, 0) AS BIGINT) AS chain_rows,
       COALESCE(g.names, []::VARCHAR[]) AS groups, COALESCE(c.codes, []::BIGINT[]) AS chains
FROM g FULL JOIN c ON g.customer_code = c.customer_code
WHERE COALESCE(g.n, 0) >= 2 OR COALESCE(c.n, 0) >= 2
"""

EXPECTED_LEADERS_WITHOUT_PHONE_SQL = f"""
SELECT leader, area, phone, role FROM ({EXPECTED_LEADER_ROSTER_SQL}) WHERE phone_e164 = ''
"""

_SCORE_TEXT = """
  CASE WHEN {p} IS NULL THEN '—' ELSE printf('%.1f', CAST({p} AS DOUBLE)) || '%' END"""
_BANDED_TEXT = """
  CASE WHEN {p} IS NULL THEN '—' ELSE printf('%.1f', CAST({p} AS DOUBLE)) || '% ' ||
    CASE WHEN {p} < 70 THEN '❌' WHEN {p} < 90 THEN '🟡' ELSE '✅' END END"""

EXPECTED_AREA_SCORECARD_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT ep.period, COALESCE(la.area, 'Não Identificada') AS area, ep.is_done, ep.visit_id
  FROM ep LEFT JOIN la ON la.leader = ep.leader
), f AS (SELECT period, area, {MEASURE} FROM a GROUP BY period, area),
d AS (SELECT area, adherence_pct AS short_pct FROM f WHERE period = 'day'),
m AS (SELECT area, adherence_pct AS month_pct FROM f WHERE period = 'month'),
s AS (SELECT d.area, d.short_pct, m.month_pct FROM d LEFT JOIN m ON m.area = d.area)
SELECT area, short_pct, month_pct,
  {_SCORE_TEXT.format(p="short_pct")} AS short_text,
  {_BANDED_TEXT.format(p="month_pct")} AS month_text,
  CAST(row_number() OVER (ORDER BY
    CASE lower(area) WHEN 'centro norte' THEN 1 WHEN 'filial' THEN 2 WHEN 'grandes redes' THEN 3
                     WHEN 'trad' THEN 4 ELSE 10000 END,
    lower(area) COLLATE C, area COLLATE C) AS INTEGER) AS position
FROM s
"""

EXPECTED_WORKER_SCORECARD_SQL = ELIGIBLE_ROWS_SQL + f"""
, aw AS (
  SELECT ep.period, la.area, NULLIF(regexp_replace(ep.worker, '^\\s+|\\s+$', '', 'g'), '') AS worker,
         ep.is_done, ep.visit_id
  FROM ep JOIN la ON la.leader = ep.leader WHERE ep.period IN ('day', 'month')
), f AS (SELECT period, area, worker, {MEASURE} FROM aw GROUP BY period, area, worker),
d AS (SELECT area, worker, adherence_pct AS short_pct FROM f
      WHERE period = 'day' AND planned > 0 AND worker IS NOT NULL),
m AS (SELECT area, worker, adherence_pct AS month_pct FROM f WHERE period = 'month'),
s AS (SELECT d.area, d.worker, d.short_pct, m.month_pct FROM d
      LEFT JOIN m ON m.area = d.area AND m.worker = d.worker)
SELECT area, worker, short_pct, month_pct,
  {_SCORE_TEXT.format(p="short_pct")} AS short_text,
  {_BANDED_TEXT.format(p="month_pct")} AS month_text,
  CAST(row_number() OVER (PARTITION BY area ORDER BY lower(worker) COLLATE C, worker COLLATE C) AS INTEGER)
    AS position
FROM s
"""

EXPECTED_LATE_ROW_IMPACT_SQL = """
WITH h AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
r AS (
  SELECT CAST(d AS DATE) AS run_date,
         CAST(d AS DATE) - CASE WHEN isodow(d) = 1 THEN 2 ELSE 1 END AS reference_date
  FROM generate_series(TIMESTAMP '2026-09-01', TIMESTAMP '2026-11-30', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <> 7
), e AS (
  SELECT v.*, CAST(v.visit_ts AS DATE) AS visit_day,
         COALESCE(v.checkin_type IN ('Manual', 'Manual e GPS'), FALSE) AS is_done
  FROM visits v
  WHERE v.visit_ts IS NOT NULL
    AND (v.off_route IS NULL OR lower(strip_accents(trim(v.off_route))) = 'nao')
    AND CAST(v.visit_ts AS DATE) NOT IN (SELECT holiday FROM h)
), j AS (
  SELECT r.run_date, r.reference_date,
    count(CASE WHEN e.is_done AND e.synced_at < CAST(r.run_date AS TIMESTAMP) THEN 1 END) AS done_then,
    count(CASE WHEN e.visit_id IS NOT NULL AND e.synced_at < CAST(r.run_date AS TIMESTAMP) THEN 1 END) AS planned_then,
    count(CASE WHEN e.is_done THEN 1 END) AS done_now,
    count(e.visit_id) AS planned_now,
    count(CASE WHEN e.synced_at >= CAST(r.run_date AS TIMESTAMP) THEN 1 END) AS late_rows
  FROM r LEFT JOIN e ON e.visit_day = r.reference_date
  GROUP BY r.run_date, r.reference_date
)
SELECT run_date, reference_date, CAST(done_then AS BIGINT) AS done_then, CAST(planned_then AS BIGINT) AS planned_then,
  CAST(CAST(CAST(done_then AS DOUBLE) / NULLIF(planned_then, 0) * 100 AS VARCHAR) AS DECIMAL(10,2)) AS pct_then,
  CAST(done_now AS BIGINT) AS done_now, CAST(planned_now AS BIGINT) AS planned_now,
  CAST(CAST(CAST(done_now AS DOUBLE) / NULLIF(planned_now, 0) * 100 AS VARCHAR) AS DECIMAL(10,2)) AS pct_now,
  CAST(late_rows AS BIGINT) AS late_rows
FROM j
"""

# Recipients of Monday 2026-11-23: every general and board roster row, and one row
# per trimmed area-leader name whose area has a named worker in the day or month.
EXPECTED_RECIPIENTS_SQL = _AREA_WORKER_MONTH.replace("WHERE ep.period = 'month'", "WHERE ep.period IN ('day', 'month')") + f"""
, roster AS ({EXPECTED_LEADER_ROSTER_SQL}),
staffed AS (SELECT DISTINCT area FROM m WHERE worker IS NOT NULL),
area_rows AS (
  SELECT regexp_replace(leader, '^\\s+|\\s+$', '', 'g') AS recipient,
         COALESCE(NULLIF(regexp_replace(area, '^\\s+|\\s+$', '', 'g'), ''), 'Não Identificada') AS area_label,
         phone_e164,
         row_number() OVER (PARTITION BY regexp_replace(leader, '^\\s+|\\s+$', '', 'g')
                            ORDER BY area COLLATE C ASC NULLS LAST, phone COLLATE C ASC NULLS LAST) AS rank
  FROM roster
  WHERE role = 'area' AND regexp_replace(leader, '^\\s+|\\s+$', '', 'g') <> ''
)
SELECT 'lider_merchan' AS kind,
       COALESCE(NULLIF(regexp_replace(leader, '^\\s+|\\s+$', '', 'g'), ''), 'Líder Merchan') AS recipient,
       CAST(NULL AS VARCHAR) AS area, phone_e164 AS phone
FROM roster WHERE role = 'general'
UNION ALL
SELECT 'diretoria', COALESCE(NULLIF(regexp_replace(leader, '^\\s+|\\s+$', '', 'g'), ''), 'Diretoria'),
       CAST(NULL AS VARCHAR), phone_e164
FROM roster WHERE role = 'board'
UNION ALL
SELECT 'lider_area', recipient, area_label, phone_e164
FROM area_rows WHERE rank = 1 AND area_label IN (SELECT area FROM staffed)
"""

EXPECTED_LEADER_MONTH_ADHERENCE_SQL = ELIGIBLE_ROWS_SQL + f"""
, a AS (
  SELECT CAST(date_trunc('month', e.visit_day) AS DATE) AS month, e.leader,
         COALESCE(la.area, 'Não Identificada') AS area, e.is_done, e.visit_id
  FROM e LEFT JOIN la ON la.leader = e.leader
)
SELECT month, leader, area, {MEASURE} FROM a GROUP BY month, leader, area
"""

EXPECTED_BOARD_AREA_SCORECARD_SQL = EXPECTED_AREA_SCORECARD_SQL.replace(
    "d AS (SELECT area, adherence_pct AS short_pct FROM f WHERE period = 'day')",
    "d AS (SELECT area, adherence_pct AS short_pct FROM f WHERE period = 'week')",
)

EXPECTED_UNIT_SCORECARD_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep),
u AS (
  SELECT g.group_name AS unit, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_groups g ON g.customer_code = c.customer_code
  WHERE g.group_name IN ('Grupo Mandacaru', 'Grupo Tucunaré', 'Grupo Jatobá', 'Rede Tucano', 'Cliente Sem Cadastro')
  UNION ALL
  SELECT ch.chain_name, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_chains cc ON cc.customer_code = c.customer_code
         JOIN chains ch ON ch.chain_code = cc.chain_code
  WHERE ch.chain_name IN ('Rede Tucano', 'Rede Arara', 'Rede Carcará')
), f AS (SELECT period, unit, {MEASURE} FROM u GROUP BY period, unit),
d AS (SELECT unit, adherence_pct AS short_pct FROM f WHERE period = 'day'),
m AS (SELECT unit, adherence_pct AS month_pct FROM f WHERE period = 'month'),
s AS (SELECT COALESCE(d.unit, m.unit) AS unit, d.short_pct, m.month_pct FROM d FULL JOIN m ON m.unit = d.unit)
SELECT unit, short_pct, month_pct,
  {_SCORE_TEXT.format(p="short_pct")} AS short_text,
  {_BANDED_TEXT.format(p="month_pct")} AS month_text,
  CAST(row_number() OVER (ORDER BY unit COLLATE C) AS INTEGER) AS position
FROM s
"""

EXPECTED_BOARD_UNIT_SCORECARD_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (SELECT ep.*, {STORE_CODE_SQL.format(c="ep.point_of_sale")} AS customer_code FROM ep),
u AS (
  SELECT g.group_name AS unit, c.period, c.is_done, c.visit_id
  FROM c JOIN customer_groups g ON g.customer_code = c.customer_code
  WHERE g.group_name IN ('Grupo Mandacaru', 'Grupo Tucunaré', 'Grupo Jatobá', 'Rede Tucano', 'Cliente Sem Cadastro')
), f AS (SELECT period, unit, {MEASURE} FROM u GROUP BY period, unit),
w AS (SELECT unit, adherence_pct AS short_pct FROM f WHERE period = 'week'),
m AS (SELECT unit, adherence_pct AS month_pct FROM f WHERE period = 'month'),
s AS (SELECT COALESCE(w.unit, m.unit) AS unit, w.short_pct, m.month_pct FROM w FULL JOIN m ON m.unit = w.unit)
SELECT unit, short_pct, month_pct,
  {_SCORE_TEXT.format(p="short_pct")} AS short_text,
  {_BANDED_TEXT.format(p="month_pct")} AS month_text,
  CAST(row_number() OVER (ORDER BY unit COLLATE C) AS INTEGER) AS position
FROM s
"""

EXPECTED_ADHERENCE_CHANGE_DRIVERS_SQL = ELIGIBLE_ROWS_SQL + """
, m AS (
  SELECT CAST(date_trunc('month', visit_day) AS DATE) AS month, leader,
         count(CASE WHEN is_done THEN 1 END) AS d, count(visit_id) AS p
  FROM e GROUP BY ALL
),
c AS (SELECT month, sum(d) AS d, sum(p) AS p FROM m GROUP BY month),
pairs AS (
  SELECT c.month, CAST(c.month - INTERVAL 1 MONTH AS DATE) AS before, c.d, c.p, b.d AS d0, b.p AS p0
  FROM c JOIN c b ON b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE) WHERE c.p > 0 AND b.p > 0
),
k AS (SELECT DISTINCT pairs.*, leader FROM pairs JOIN m ON m.month IN (pairs.month, pairs.before)),
f AS (
  SELECT k.*, COALESCE(a.d, 0) AS done, COALESCE(a.p, 0) AS planned, COALESCE(b.d, 0) AS prev_done, COALESCE(b.p, 0) AS prev_planned
  FROM k LEFT JOIN m a ON a.month = k.month AND a.leader IS NOT DISTINCT FROM k.leader
         LEFT JOIN m b ON b.month = k.before AND b.leader IS NOT DISTINCT FROM k.leader
)
SELECT month, leader, done, planned, prev_done, prev_planned,
       round(100 * ((done - d0 / p0 * planned) / p - (prev_done - d0 / p0 * prev_planned) / p0), 6) AS points
FROM f
"""

EXPECTED_MISSED_STORES_SQL = ELIGIBLE_ROWS_SQL + """
, c AS (
  SELECT *, trim(split_part(point_of_sale, '-', 1), ' ') AS head FROM e WHERE visit_day < DATE '2026-11-23'
),
v AS (
  SELECT visit_day, leader, is_done, is_planned, CAST(head AS INTEGER) AS customer_code
  FROM c WHERE regexp_full_match(head, '[0-9]+') AND TRY_CAST(head AS INTEGER) <> 99999
),
l AS (SELECT customer_code, max(CASE WHEN is_done THEN visit_day END) AS last_done_day FROM v GROUP BY 1),
missed AS (
  SELECT v.*, last_done_day, max(visit_day) OVER (PARTITION BY customer_code) AS latest
  FROM v JOIN l USING (customer_code)
  WHERE is_planned AND (last_done_day IS NULL OR visit_day > last_done_day)
)
SELECT customer_code, last_done_day, count(DISTINCT visit_day) AS missed_days, min(visit_day) AS first_missed_day,
       COALESCE(list_sort(list(DISTINCT leader) FILTER (visit_day = latest AND leader IS NOT NULL)), []) AS leaders
FROM missed GROUP BY customer_code, last_done_day
"""

EXPECTED_VISITS_UPSERT_SQL = """
SELECT *, CAST(visit_ts AS DATE) AS visit_day FROM visits
WHERE visit_id IS NOT NULL AND visit_ts IS NOT NULL AND visit_ts <= synced_at
QUALIFY row_number() OVER (
  PARTITION BY visit_id
  ORDER BY synced_at DESC, visit_ts, checkin_type NULLS LAST, off_route NULLS LAST, worker NULLS LAST,
           leader NULLS LAST, point_of_sale NULLS LAST
) = 1
"""

EXPECTED_LEADER_AREA_PERIODS_UPDATE_SQL = """
WITH known AS (
  SELECT p.*, EXISTS (SELECT 1 FROM leader_areas a WHERE a.leader = p.leader AND a.area IS NOT DISTINCT FROM p.area) AS mapped
  FROM leader_area_periods p
)
SELECT leader, area, valid_from, CASE WHEN valid_to IS NULL AND NOT mapped THEN DATE '2026-12-01' ELSE valid_to END AS valid_to
FROM known
UNION
SELECT leader, area, DATE '2026-12-01', NULL FROM leader_areas a
WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.valid_to IS NULL AND k.leader = a.leader AND k.area IS NOT DISTINCT FROM a.area
)
"""

EXPECTED_AREA_RESTATEMENT_SQL = ELIGIBLE_ROWS_SQL + f"""
, r AS (
  SELECT run_date, CAST(date_trunc('month', run_date - CASE WHEN isodow(run_date) = 1 THEN 2 ELSE 1 END) AS DATE) AS first_day
  FROM (SELECT CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-11-30', INTERVAL 1 DAY)) AS DATE) AS run_date)
  WHERE isodow(run_date) < 7
),
a AS (
  SELECT e.*, COALESCE(NULLIF(regexp_replace(p.area, '^\\s+|\\s+$', '', 'g'), ''), 'Não Identificada') AS area
  FROM e LEFT JOIN leader_area_periods p
    ON p.leader = e.leader AND (p.valid_from IS NULL OR p.valid_from <= e.visit_day)
   AND (p.valid_to IS NULL OR e.visit_day < p.valid_to)
),
s AS (
  SELECT run_date, area,
         count(CASE WHEN is_done AND synced_at < run_date THEN 1 END) AS done_then,
         count(CASE WHEN synced_at < run_date THEN visit_id END) AS planned_then,
         count(CASE WHEN is_done THEN 1 END) AS done_now, count(visit_id) AS planned_now
  FROM r JOIN a ON visit_day >= first_day AND visit_day < run_date
  GROUP BY run_date, area
)
SELECT run_date, area, done_then, planned_then, {PCT.format(d="done_then", p="planned_then")} AS pct_then,
       done_now, planned_now, {PCT.format(d="done_now", p="planned_now")} AS pct_now
FROM s
"""

# Every pair of names is compared here; the distance counts bytes, which are code points
# once accents are gone.
EXPECTED_LEADER_NAME_REPAIRS_SQL = """
WITH n AS (
  SELECT leader, count(*) AS n_rows FROM visits
  WHERE leader IS NOT NULL AND leader NOT IN (SELECT leader FROM leader_areas WHERE leader IS NOT NULL)
  GROUP BY leader
),
d AS (
  SELECT n.leader, a.leader AS name,
         levenshtein(trim(regexp_replace(lower(strip_accents(n.leader)), '\\s+', ' ', 'g')),
                     trim(regexp_replace(lower(strip_accents(a.leader)), '\\s+', ' ', 'g'))) AS distance
  FROM n CROSS JOIN (SELECT DISTINCT leader FROM leader_areas WHERE leader IS NOT NULL) a
),
best AS (SELECT leader, min(distance) AS distance FROM d WHERE distance <= 2 GROUP BY leader)
SELECT n.leader, n_rows, CAST(best.distance AS INTEGER) AS distance,
       COALESCE((SELECT list_sort(list(name)) FROM d WHERE d.leader = n.leader AND d.distance = best.distance), []) AS suggestions
FROM n LEFT JOIN best ON best.leader = n.leader
"""

EXPECTED_DAILY_COUNTS_UPDATE_SQL = ELIGIBLE_ROWS_SQL + """
, named AS (SELECT * REPLACE (NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker) FROM e),
newest AS (
  SELECT *, visit_id IS NOT NULL AND visit_ts <= synced_at AND row_number() OVER (
    PARTITION BY visit_id
    ORDER BY visit_ts <= synced_at DESC NULLS LAST, synced_at DESC, visit_ts, checkin_type NULLS LAST, off_route NULLS LAST,
             worker NULLS LAST, leader NULLS LAST, point_of_sale NULLS LAST
  ) = 1 AS is_newest
  FROM visits
),
once AS (
  SELECT CAST(visit_ts AS DATE) AS visit_day, leader, NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker,
         count(*) FILTER (checkin_type IN ('Manual', 'Manual e GPS')) AS done_once, count(*) AS planned_once
  FROM newest
  WHERE is_newest AND (off_route IS NULL OR lower(strip_accents(trim(off_route))) = 'nao')
    AND CAST(visit_ts AS DATE) NOT IN (SELECT holiday FROM h)
  GROUP BY ALL
),
every AS (
  SELECT visit_day, leader, worker, count(*) FILTER (is_done) AS done, count(visit_id) AS planned FROM named GROUP BY ALL
)
SELECT every.*, COALESCE(done_once, 0) AS done_once, COALESCE(planned_once, 0) AS planned_once
FROM every LEFT JOIN once ON every.visit_day = once.visit_day
  AND every.leader IS NOT DISTINCT FROM once.leader AND every.worker IS NOT DISTINCT FROM once.worker
"""

EXPECTED_WORKER_BAD_RUNS_SQL = ELIGIBLE_ROWS_SQL + f"""
, named AS (
  SELECT area, NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker, visit_day, is_done, visit_id
  FROM e JOIN la USING (leader)
),
bad AS (
  SELECT area, worker, visit_day, count(*) FILTER (is_done) AS done, count(visit_id) AS planned
  FROM named WHERE worker IS NOT NULL AND isodow(visit_day) < 7 GROUP BY ALL
  HAVING {PCT.format(d="count(*) FILTER (is_done)", p="count(visit_id)")} < 70
),
seen AS (SELECT visit_day AS d FROM bad UNION SELECT holiday FROM h),
working AS (
  SELECT d, row_number() OVER (ORDER BY d) AS number
  FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM seen)
  WHERE isodow(d) < 7 AND d NOT IN (SELECT holiday FROM h)
),
runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY area, worker ORDER BY number) AS run FROM bad JOIN working ON d = visit_day
)
SELECT area, worker, count(*) AS bad_days, min(visit_day) AS first_day, max(visit_day) AS last_day,
       CAST(sum(done) AS BIGINT) AS done, CAST(sum(planned) AS BIGINT) AS planned
FROM runs GROUP BY area, worker, run
QUALIFY row_number() OVER (PARTITION BY area, worker ORDER BY bad_days DESC, last_day DESC) = 1
"""

EXPECTED_CHECKIN_BURSTS_SQL = ELIGIBLE_ROWS_SQL + f"""
, c AS (
  SELECT NULLIF(regexp_replace(worker, '^\\s+|\\s+$', '', 'g'), '') AS worker, visit_ts, leader,
         {STORE_CODE_SQL.format(c="point_of_sale")} AS code
  FROM e WHERE is_done
),
k AS (SELECT * FROM c WHERE worker IS NOT NULL AND code <> 99999),
s AS (
  SELECT *, visit_ts - lag(visit_ts) OVER (PARTITION BY worker ORDER BY visit_ts) > INTERVAL 10 MINUTE AS starts FROM k
),
b AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY worker ORDER BY visit_ts) AS burst FROM s)
SELECT worker, min(visit_ts) AS first_ts, max(visit_ts) AS last_ts, count(DISTINCT code) AS customers,
       COALESCE(list_sort(list(DISTINCT leader) FILTER (leader IS NOT NULL)), []) AS leaders
FROM b GROUP BY worker, burst HAVING count(DISTINCT code) >= 3
"""
