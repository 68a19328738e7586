"""The models' scoring sets and ground truth labels in plain SQL."""

from wardbook.queries.common_sql import (
    COUNTED_VISITS,
    HAS_SUMMARY,
    PATIENT_STAYS,
    hours,
)

FORECAST_DAYS = f"""
WITH v AS (SELECT facility_id, entered_at::DATE AS seen FROM {COUNTED_VISITS})
SELECT facility_id, DATE '2024-01-01' + n::INT AS "day",
    count(*) FILTER (seen = DATE '2024-01-01' + n::INT) AS actual_visits,
    count(*) FILTER (seen = DATE '2023-12-25' + (n % 7)::INT) AS naive_visits
FROM v, range(14) r(n) GROUP BY facility_id, n
HAVING bool_or(seen BETWEEN DATE '2023-07-01' AND DATE '2023-12-31')
"""

SUMMARY_OUTCOMES = f"""
SELECT facility_id, admission_no, patient_id, NOT {HAS_SUMMARY} AS summary_missing
FROM {PATIENT_STAYS} s WHERE strftime(ended, '%Y-%m') = '2023-12'
"""

STAY_LENGTHS = f"""
SELECT facility_id, admission_no, patient_id, {hours("started", "ended")} / 24 AS actual_days
FROM {PATIENT_STAYS} WHERE ended > started AND strftime(started, '%Y-%m') = '2023-12'
"""

MEDIAN_EARLIER_STAY = f"""
SELECT median({hours("started", "ended")} / 24) FROM {PATIENT_STAYS} WHERE ended > started AND ended < '2023-12-01'
"""

SAMPLE_OUTCOMES = """
SELECT facility_id, request_no, test_code, collected_at,
    count(*) FILTER (validated_at <= collected_at + INTERVAL 24 HOUR) = 0 AS is_delayed
FROM requisitions
WHERE facility_id IS NOT NULL AND request_no IS NOT NULL AND test_code IS NOT NULL
    AND strftime(collected_at, '%Y-%m') = '2023-12'
GROUP BY ALL
"""

ACTIVITY_MIX = f"""
WITH counted AS (
    SELECT facility_id, count(*) AS v, count(*) FILTER (reg_flag = 1) AS n, count(*) FILTER (confirm_status = 2) AS rx,
        (SELECT count(*) FROM admissions x WHERE x.facility_id = c.facility_id AND x.is_valid = 1) AS a,
        (SELECT count(request_no) FROM requisitions x WHERE x.facility_id = c.facility_id) AS l
    FROM {COUNTED_VISITS} c GROUP BY facility_id)
SELECT facility_id, n / v AS new_share, rx / v AS rx_share, a / (v + a + l) AS inpatient_share,
    l / (v + a + l) AS lab_share
FROM counted
"""
