"""The queries on stays in plain SQL, by brute force wherever the plans are cleverer."""

from wardbook.queries.common_sql import (
    LAB_COUNTS,
    VALID_INPATIENT_RECORDS,
    NOW,
    STAYS_BY_ADMISSION_NO,
    PATIENT_STAYS,
    REPORTABLE_VISITS,
    date_spine,
    hours,
    year_month,
)

LENGTH_OF_STAY_STATS = f"""
SELECT facility_id, "year", "month", len(lengths) AS stays, list_avg(lengths) AS mean_days,
    lengths[(len(lengths) + 1) // 2] AS median_days, lengths[(9 * len(lengths) + 9) // 10] AS p90_days
FROM (SELECT facility_id, {year_month("ended")}, list_sort(list({hours("started", "ended")} / 24)) AS lengths
      FROM {STAYS_BY_ADMISSION_NO} WHERE ended >= started GROUP BY ALL)
"""

MIDNIGHT_BED_CENSUS = f"""
SELECT facility_id, "day" AS census_date, count(*) FILTER (present) AS inpatients,
    count(*) FILTER (present AND started <= "day" - INTERVAL 21 DAY) AS long_stays
FROM (SELECT *, started <= "day" AND (ended IS NULL OR ended > "day") AS present
      FROM {STAYS_BY_ADMISSION_NO} s, {date_spine("2024-01-15")} d WHERE started IS NOT NULL)
GROUP BY ALL
"""

PEAK_BED_OCCUPANCY = f"""
WITH stays AS (SELECT * FROM {STAYS_BY_ADMISSION_NO} WHERE started < coalesce(ended, TIMESTAMP 'infinity')),
moments AS (
    SELECT facility_id, started AS moment FROM stays
    UNION
    SELECT facility_id, unnest(generate_series(date_trunc('month', started), {NOW}, INTERVAL 1 MONTH)) FROM stays),
levels AS (
    SELECT facility_id, moment, count(*) AS inpatients FROM moments JOIN stays USING (facility_id)
    WHERE started <= moment AND moment < coalesce(ended, TIMESTAMP 'infinity') GROUP BY ALL)
SELECT facility_id, {year_month("moment")}, max(inpatients) AS peak_inpatients,
    first(moment ORDER BY inpatients DESC, moment) AS peak_at
FROM levels GROUP BY ALL
"""

DEPARTMENT_TRANSFERS = f"""
WITH reached AS (
    SELECT facility_id, admission_no, dept_code, min(entered_at) AS since FROM {VALID_INPATIENT_RECORDS}
    WHERE admission_no IS NOT NULL AND entered_at IS NOT NULL AND dept_code IS NOT NULL GROUP BY ALL)
SELECT facility_id, from_dept, dept_code AS to_dept, count(*) AS transfers
FROM (SELECT *, lag(dept_code) OVER (PARTITION BY facility_id, admission_no ORDER BY since, dept_code) AS from_dept
      FROM reached)
WHERE from_dept IS NOT NULL GROUP BY ALL
"""

_READMISSION_CONDITION = "n.patient_id = s.patient_id AND n.started > s.ended AND n.started <= s.ended + INTERVAL 720 HOUR"

READMISSION_RATE = f"""
WITH stays AS {PATIENT_STAYS},
flagged AS (
    SELECT *, EXISTS (FROM stays n WHERE {_READMISSION_CONDITION}) AS anywhere,
        EXISTS (FROM stays n WHERE {_READMISSION_CONDITION} AND n.facility_id = s.facility_id) AS here
    FROM stays s WHERE ended >= started)
SELECT facility_id, {year_month("ended")}, count(*) AS discharges, count(*) FILTER (anywhere) AS readmitted,
    count(*) FILTER (here) AS readmitted_here, count(*) FILTER (anywhere) / count(*) AS readmission_rate
FROM flagged GROUP BY ALL
"""

CARE_EPISODES = f"""
WITH stays AS (SELECT * FROM {PATIENT_STAYS} WHERE ended >= started),
openings AS (
    SELECT DISTINCT patient_id, started FROM stays s
    WHERE NOT EXISTS (FROM stays e WHERE e.patient_id = s.patient_id AND e.started < s.started
                                     AND s.started <= e.ended + INTERVAL 24 HOUR))
SELECT s.patient_id, o.started AS started_at, max(ended) AS ended_at, count(*) AS stays,
    count(DISTINCT facility_id) AS facilities_used
FROM stays s ASOF JOIN openings o ON s.patient_id = o.patient_id AND s.started >= o.started
GROUP BY ALL
"""

VISIT_BEFORE_ADMISSION = f"""
SELECT s.facility_id, s.admission_no, s.patient_id, started AS admitted_at, visit_no, entered_at AS visit_at,
    {hours("entered_at", "started")} AS wait_hours
FROM (SELECT * FROM {PATIENT_STAYS} WHERE started IS NOT NULL) s
LEFT JOIN {REPORTABLE_VISITS} v
    ON v.patient_id = s.patient_id AND entered_at BETWEEN started - INTERVAL 720 HOUR AND started
QUALIFY row_number() OVER (PARTITION BY s.facility_id, s.admission_no, s.patient_id
                           ORDER BY entered_at DESC, visit_no DESC NULLS LAST) = 1
"""

INPATIENT_LAB_USAGE = f"""
SELECT s.facility_id, s.admission_no, s.patient_id, {LAB_COUNTS}
FROM (SELECT * FROM {PATIENT_STAYS} WHERE started IS NOT NULL) s
LEFT JOIN requisitions r ON r.facility_id = s.facility_id AND r.patient_id = s.patient_id
    AND required_at BETWEEN started AND coalesce(ended, {NOW})
GROUP BY ALL
"""

DISCHARGED_STAYS = f"""
SELECT facility_id, admission_no, ended AS discharged_at, count(*) OVER (PARTITION BY facility_id) AS facility_stays
FROM {STAYS_BY_ADMISSION_NO} WHERE ended IS NOT NULL
"""
