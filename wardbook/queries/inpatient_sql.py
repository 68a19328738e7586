"""Reference SQL for the inpatient queries."""

from wardbook.queries.common_sql import (
    HAS_SUMMARY,
    VALID_INPATIENT_RECORDS,
    NOW,
    PATIENT_STAYS,
    REPORTED_RECORDS,
    STAY_JOIN_CONDITION,
    SUMMARIES,
    TODAY,
    hours,
    percent,
    year_month,
)

ADMISSION_COUNTS = f"""
SELECT facility_id, {year_month("admitted_at")},
    count(DISTINCT row(dept_code, admission_no, admitted_at::DATE)) AS admissions
FROM {REPORTED_RECORDS} GROUP BY ALL
"""

DISCHARGE_COUNTS = f"""
SELECT facility_id, {year_month("discharged_at")},
    count(admission_no) AS discharges, count(DISTINCT admission_no) AS distinct_stays
FROM {REPORTED_RECORDS} WHERE discharged_at IS NOT NULL GROUP BY ALL
"""

DISCHARGE_SUMMARY_COUNTS = f"""
SELECT facility_id, {year_month("discharged_at")},
    count(DISTINCT row(dept_code, admission_no, discharged_at::DATE)) AS summaries
FROM {REPORTED_RECORDS} s WHERE discharged_at IS NOT NULL AND {HAS_SUMMARY} GROUP BY ALL
"""

INPATIENT_MONTHLY_REPORT = f"""
SELECT "month", "year", facility_id, facility_name, admissions, discharges, summaries,
    {percent("summaries", "discharges")} AS summary_percent
FROM ({ADMISSION_COUNTS}) a NATURAL JOIN ({DISCHARGE_COUNTS}) b NATURAL JOIN ({DISCHARGE_SUMMARY_COUNTS}) c
LEFT JOIN facilities USING (facility_id)
ORDER BY "month", "year", facility_id
"""

DEPARTMENT_COMPLETION_RANKING = f"""
WITH counted AS (
    SELECT facility_id, dept_code, {year_month("discharged_at")}, count(*) AS discharges,
        count(DISTINCT row(admission_no, discharged_at::DATE)) FILTER (done) AS summaries
    FROM (SELECT *, {HAS_SUMMARY} AS done FROM {VALID_INPATIENT_RECORDS} s)
    WHERE admission_no IS NOT NULL AND discharged_at IS NOT NULL GROUP BY ALL),
rated AS (SELECT *, {percent("summaries", "discharges")} AS summary_percent FROM counted)
SELECT *, (SELECT 1 + count(*) FROM rated o
           WHERE o.facility_id = r.facility_id AND o.year = r.year AND o.month = r.month
             AND o.summary_percent > r.summary_percent)::INT AS completion_rank
FROM rated r
"""

MISSING_SUMMARY_WORKLIST = f"""
SELECT facility_id, admission_no, patient_id, ended AS discharged_at,
    EXISTS (SELECT 1 FROM patient_profiles d
            WHERE {STAY_JOIN_CONDITION} AND is_valid = 1 AND profile_type = 16 AND profile_status = 1) AS has_draft,
    ({TODAY} - ended::DATE)::INT AS days_open,
    row_number() OVER (PARTITION BY facility_id ORDER BY ended, admission_no, patient_id) AS queue_position
FROM {PATIENT_STAYS} s WHERE ended < {NOW} AND NOT {HAS_SUMMARY}
"""

SUMMARY_TIMELINESS = f"""
WITH timed AS (
    SELECT *, (SELECT min(entered_at) FROM {SUMMARIES} d WHERE {STAY_JOIN_CONDITION}) AS written
    FROM {PATIENT_STAYS} s WHERE ended IS NOT NULL),
delays AS (SELECT *, CASE WHEN written < ended THEN 0 ELSE {hours("ended", "written")} END AS delay FROM timed)
SELECT facility_id, {year_month("ended")}, count(*) AS stays, count(written) AS with_summary,
    count(*) FILTER (written <= ended + INTERVAL 24 HOUR) AS within_24h,
    avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM delays GROUP BY ALL
"""

MISFILED_SUMMARIES = f"""
WITH s AS (SELECT * FROM admissions WHERE is_valid = 1)
SELECT DISTINCT profile_no, facility_id, admission_no, patient_id,
    CASE WHEN facility_id IS NULL OR admission_no IS NULL OR patient_id IS NULL THEN 'missing_key'
         WHEN EXISTS (FROM s WHERE s.facility_id = d.facility_id AND s.admission_no = d.admission_no)
             THEN 'other_patient'
         WHEN EXISTS (FROM s WHERE s.patient_id = d.patient_id AND s.admission_no = d.admission_no)
             THEN 'other_facility'
         ELSE 'no_stay' END AS reason
FROM {SUMMARIES} d WHERE NOT EXISTS (FROM s WHERE {STAY_JOIN_CONDITION})
"""

ADMISSIONS_CURRENT_STATE = """
SELECT * FROM (
    SELECT * FROM admissions WHERE facility_id IS NOT NULL AND admission_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, admission_no
        ORDER BY entered_at DESC NULLS LAST, discharged_at DESC NULLS LAST, admitted_at DESC NULLS LAST,
                 dept_code DESC NULLS LAST, patient_id DESC NULLS LAST, is_valid DESC NULLS LAST) = 1)
WHERE is_valid = 1
"""
