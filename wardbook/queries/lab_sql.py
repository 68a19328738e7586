"""The laboratory queries in plain SQL."""

from wardbook.queries.common_sql import (
    LAB_COUNTS,
    NOW,
    REQUIRED_LAST_MONTH,
    hours,
    percent,
    year_month,
)

LAB_MONTHLY = f"""
SELECT {LAB_COUNTS}, facility_id, facility_name
FROM requisitions JOIN facilities USING (facility_id) WHERE {REQUIRED_LAST_MONTH} GROUP BY ALL
"""

LAB_FUNNEL_ROLLUP = f"""
WITH r AS (
    SELECT requisitions.*, region_name, {year_month("required_at")}
    FROM requisitions JOIN facilities USING (facility_id) WHERE required_at IS NOT NULL)
SELECT *, {percent("reports_generated", "lab_requests")} AS report_percent FROM (
    SELECT 'facility' AS level, region_name, facility_id, "year", "month", {LAB_COUNTS} FROM r GROUP BY ALL
    UNION ALL SELECT 'region', region_name, NULL, "year", "month", {LAB_COUNTS} FROM r GROUP BY ALL
    UNION ALL SELECT 'network', NULL, NULL, "year", "month", {LAB_COUNTS} FROM r GROUP BY ALL)
"""

LAB_BACKLOG_AGING = f"""
SELECT facility_id, CASE WHEN collected_at <= {NOW} THEN 'awaiting_result' ELSE 'awaiting_sample' END AS stage,
    CASE WHEN waited < 24 THEN 'under_1d' WHEN waited < 168 THEN 'under_7d'
         WHEN waited < 720 THEN 'under_30d' ELSE 'older' END AS age_band,
    count(*) AS open_rows, min(required_at) AS oldest_required_at
FROM (SELECT *, {hours("required_at", NOW)} AS waited FROM requisitions)
WHERE facility_id IS NOT NULL AND waited >= 0 AND (validated_at IS NULL OR validated_at > {NOW})
GROUP BY ALL
"""

REPEAT_LAB_TESTS = """
WITH ordered AS (
    SELECT * FROM (SELECT DISTINCT facility_id, patient_id, test_code, required_at FROM requisitions)
    WHERE COLUMNS(*) IS NOT NULL),
flagged AS (
    SELECT *, EXISTS (FROM ordered e WHERE e.patient_id = o.patient_id AND e.test_code = o.test_code
                      AND e.required_at < o.required_at AND e.required_at >= o.required_at - INTERVAL 72 HOUR) AS again
    FROM ordered o)
SELECT facility_id, test_code, count(*) AS test_orders, count(*) FILTER (again) AS repeat_orders,
    count(DISTINCT patient_id) FILTER (again) AS repeat_patients
FROM flagged GROUP BY ALL
"""

SORTED_TURNAROUNDS = """
WITH r AS (
    SELECT facility_id, test_code, (epoch_us(validated_at) - epoch_us(collected_at)) / 60e6 AS taken
    FROM requisitions WHERE facility_id IS NOT NULL AND test_code IS NOT NULL AND validated_at >= collected_at)
SELECT 'facility' AS level, facility_id AS group_id, list_sort(list(taken)) AS turnarounds FROM r GROUP BY ALL
UNION ALL SELECT 'test', test_code, list_sort(list(taken)) FROM r GROUP BY ALL
"""

INPATIENT_LAB_HISTORY = """
SELECT * FROM requisitions r
WHERE EXISTS (FROM admissions a WHERE is_valid = 1 AND a.patient_id = r.patient_id AND a.facility_id = r.facility_id)
"""
