"""The outpatient queries in plain SQL."""

from wardbook.queries.common_sql import (
    COUNTED_VISITS,
    ENTERED_LAST_MONTH,
    REPORTABLE_VISITS,
    VISIT_COUNTS,
    date_spine,
    percent,
    year_month,
)

OUTPATIENT_MONTHLY = f"""
SELECT facility_id, facility_name, {VISIT_COUNTS}, 12 AS "month", 2023 AS "year"
FROM (SELECT * FROM {REPORTABLE_VISITS} WHERE {ENTERED_LAST_MONTH}) v JOIN facilities USING (facility_id)
GROUP BY facility_id, facility_name
"""

OUTPATIENT_MONTHLY_TREND = f"""
WITH m AS (
    SELECT facility_id, facility_name, {year_month("v.entered_at")}, {VISIT_COUNTS}
    FROM {COUNTED_VISITS} v JOIN facilities USING (facility_id) GROUP BY ALL)
SELECT m.*, {percent("m.rx_visits", "m.total_visits")} AS rx_percent,
    m.total_visits - b.total_visits AS visit_change,
    (SELECT sum(e.total_visits)::BIGINT FROM m e
     WHERE e.facility_id = m.facility_id AND e.year = m.year AND e.month <= m.month) AS year_to_date
FROM m LEFT JOIN m b ON b.facility_id = m.facility_id
    AND make_date(b.year, b.month, 1) + INTERVAL 1 MONTH = make_date(m.year, m.month, 1)
"""

LATE_VISIT_RESTATEMENT = f"""
WITH seen AS (
    SELECT facility_id, last_day(entered_at) + n::INT AS run_date, {year_month("entered_at")},
        coalesce(received_at, entered_at) <= last_day(entered_at) + n::INT AS visible
    FROM {COUNTED_VISITS}, range(1, 16) r(n)
    WHERE entered_at::DATE <> last_day(entered_at) AND year(entered_at) <= 2023),
runs AS (
    SELECT facility_id, run_date, "year", "month", count(*) FILTER (visible) AS total_visits,
        count(*) FILTER (NOT visible) AS pending_visits
    FROM seen GROUP BY ALL)
SELECT facility_id, run_date, "year", "month", total_visits,
    total_visits - lag(total_visits) OVER (PARTITION BY facility_id, "year", "month" ORDER BY run_date) AS added_visits,
    pending_visits
FROM runs
"""

REGISTRATION_FLAG_CHECK = f"""
SELECT facility_id, {year_month("entered_at")},
    count(*) FILTER (reg_flag = 1 AND place = 1) AS new_and_first,
    count(*) FILTER (reg_flag = 1 AND place > 1) AS new_but_seen,
    count(*) FILTER (reg_flag <> 1 AND place = 1) AS returning_but_first,
    count(*) FILTER (reg_flag <> 1 AND place > 1) AS returning_and_seen
FROM (SELECT *, rank() OVER (PARTITION BY facility_id, patient_id ORDER BY entered_at) AS place
      FROM {COUNTED_VISITS} WHERE patient_id IS NOT NULL)
GROUP BY ALL
"""

PATIENT_RETURN_COHORTS = f"""
WITH v AS (SELECT * FROM {COUNTED_VISITS} WHERE patient_id IS NOT NULL),
members AS (
    SELECT facility_id, patient_id, date_trunc('month', min(entered_at))::DATE AS cohort_month FROM v GROUP BY ALL),
sizes AS (SELECT facility_id, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT facility_id, cohort_month, date_diff('month', cohort_month, entered_at::DATE)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size
FROM v JOIN members USING (facility_id, patient_id) JOIN sizes USING (facility_id, cohort_month)
GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
WITH days AS {date_spine("2024-01-14")},
counted AS (
    SELECT facility_id, "day", count(*) AS n
    FROM {COUNTED_VISITS} v JOIN days ON "day" = entered_at::DATE GROUP BY ALL),
series AS (
    SELECT facility_id, "day", dayofweek("day") AS dow, coalesce(n, 0) AS visits
    FROM (SELECT * FROM (SELECT DISTINCT facility_id FROM counted), days) LEFT JOIN counted USING (facility_id, "day")),
usual AS (
    SELECT facility_id, dow, median(visits::DOUBLE) AS usual_visits, mad(visits::DOUBLE) AS usual_deviation
    FROM series GROUP BY ALL)
SELECT facility_id, "day", visits, usual_visits, usual_deviation,
    abs(visits - usual_visits) > 5 * greatest(usual_deviation, 1) AS is_anomaly
FROM series JOIN usual USING (facility_id, dow)
"""

EXACT_DISTINCT_PATIENTS = f"""
SELECT ['facility_month', 'facility', 'month', 'network'][grouping(facility_id, "month") + 1] AS level,
    facility_id, "year", "month", count(*) AS visits, count(DISTINCT patient_id) AS patients
FROM (SELECT *, {year_month("entered_at")} FROM {COUNTED_VISITS} WHERE patient_id IS NOT NULL)
GROUP BY GROUPING SETS ((facility_id, "year", "month"), (facility_id), ("year", "month"), ())
"""
