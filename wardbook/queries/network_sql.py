"""The cross-service queries in plain SQL, plus exact reference data for the approximate and iterative queries."""

from wardbook.queries.common_sql import (
    ALL_VISITS,
    COUNTED_VISITS,
    VALID_INPATIENT_RECORDS,
    date_spine,
    year_month,
)

DAILY_ACTIVITY_SERIES = f"""
WITH grid AS (SELECT facility_id, "day" FROM facilities, {date_spine("2024-01-14")}),
v AS (SELECT facility_id, entered_at::DATE AS "day", count(*) AS n FROM {COUNTED_VISITS} GROUP BY ALL),
a AS (SELECT facility_id, admitted_at::DATE AS "day", count(DISTINCT row(dept_code, admission_no)) AS n
      FROM {VALID_INPATIENT_RECORDS} GROUP BY ALL),
d AS (SELECT facility_id, discharged_at::DATE AS "day", count(admission_no) AS n FROM {VALID_INPATIENT_RECORDS} GROUP BY ALL),
r AS (SELECT facility_id, required_at::DATE AS "day", count(request_no) AS n FROM requisitions GROUP BY ALL)
SELECT facility_id, "day", coalesce(v.n, 0) AS visits, coalesce(a.n, 0) AS admissions, coalesce(d.n, 0) AS discharges,
    coalesce(r.n, 0) AS lab_requests,
    avg(coalesce(v.n, 0)) OVER (PARTITION BY facility_id ORDER BY "day" ROWS 6 PRECEDING) AS visits_7d_mean
FROM grid LEFT JOIN v USING (facility_id, "day") LEFT JOIN a USING (facility_id, "day")
    LEFT JOIN d USING (facility_id, "day") LEFT JOIN r USING (facility_id, "day")
"""

PATIENT_ACTIVITY_SUMMARY = f"""
WITH seen AS {COUNTED_VISITS},
admitted AS (SELECT * FROM {VALID_INPATIENT_RECORDS} WHERE admission_no IS NOT NULL),
tested AS (SELECT * FROM requisitions WHERE request_no IS NOT NULL),
places AS (SELECT patient_id, facility_id FROM seen UNION SELECT patient_id, facility_id FROM admitted
           UNION SELECT patient_id, facility_id FROM tested)
SELECT patient_id,
    (SELECT count(*) FROM seen x WHERE x.patient_id = p.patient_id) AS visits,
    (SELECT count(*) FROM seen x WHERE x.patient_id = p.patient_id AND confirm_status = 2) AS rx_visits,
    (SELECT max(x.entered_at) FROM seen x WHERE x.patient_id = p.patient_id) AS last_visit_at,
    (SELECT count(DISTINCT row(x.facility_id, admission_no)) FROM admitted x
     WHERE x.patient_id = p.patient_id) AS stays,
    (SELECT count(*) FROM tested x WHERE x.patient_id = p.patient_id) AS lab_requests,
    (SELECT count(x.facility_id) FROM places x WHERE x.patient_id = p.patient_id) AS facilities_used
FROM patients p
"""

APPROX_FREQUENT_PATIENTS = f"""
SELECT patient_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT patient_id FROM {ALL_VISITS} UNION ALL SELECT patient_id FROM admissions
      UNION ALL SELECT patient_id FROM requisitions)
WHERE patient_id IS NOT NULL GROUP BY patient_id QUALIFY 1000 * estimated_rows > total_rows
"""

LINKED_PATIENT_GROUPS = """
WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT patient_id, health_card::VARCHAR AS tie FROM patients WHERE is_valid = 1
        UNION SELECT patient_id, facility_id || '/' || admission_no FROM admissions WHERE is_valid = 1
        UNION SELECT patient_id, facility_id || '/' || admission_no FROM patient_profiles WHERE is_valid = 1)),
links AS (
    SELECT DISTINCT x.patient_id AS a, y.patient_id AS b FROM ties x JOIN ties y USING (tie)
    WHERE x.patient_id <> y.patient_id),
reach(patient_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reach JOIN links ON a = patient_id WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT patient_id, min(origin) AS group_id FROM reach GROUP BY patient_id)
"""

ORDERED_CONTACTS = f"""
SELECT * FROM (
    SELECT patient_id, entered_at AS contact_at, facility_id FROM {ALL_VISITS} WHERE is_valid = 1
    UNION SELECT patient_id, admitted_at, facility_id FROM admissions WHERE is_valid = 1)
WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL
"""

FACILITY_PATIENTS = f"""
SELECT facility_id, list(patient_id) AS patient_ids FROM (
    SELECT facility_id, patient_id FROM {ALL_VISITS} WHERE is_valid = 1
    UNION SELECT facility_id, patient_id FROM admissions WHERE is_valid = 1
    UNION SELECT facility_id, patient_id FROM requisitions)
WHERE facility_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL
"""

_SERVICE_CONTACTS = f"""(
    SELECT facility_id, {year_month("seen_at")}, patient_id, service
    FROM (SELECT facility_id, entered_at AS seen_at, patient_id, 'o' AS service FROM {COUNTED_VISITS}
          UNION ALL SELECT facility_id, admitted_at, patient_id, 'i' FROM {VALID_INPATIENT_RECORDS}
          UNION ALL SELECT facility_id, required_at, patient_id, 'l' FROM requisitions)
    WHERE facility_id IS NOT NULL AND seen_at IS NOT NULL)"""

PATIENTS_SERVED_ROLLUP = f"""
WITH contacts AS {_SERVICE_CONTACTS},
served AS (
    SELECT ['facility_month', 'facility', 'month', 'network'][1 + grouping(facility_id, "month")] AS level,
        facility_id, "year", "month", patient_id, list(DISTINCT service) AS services, count(*) AS n
    FROM contacts GROUP BY patient_id, CUBE (facility_id, ("year", "month")))
SELECT level, facility_id, "year", "month", count(patient_id) FILTER ('o' IN services) AS outpatients,
    count(patient_id) FILTER ('i' IN services) AS inpatients,
    count(patient_id) FILTER ('l' IN services) AS lab_patients,
    count(patient_id) AS patients, count(patient_id) FILTER (len(services) = 3) AS all_service_patients,
    sum(if(patient_id IS NULL, n, 0))::BIGINT AS unnumbered_contacts
FROM served GROUP BY ALL
"""

PATIENT_TURNOVER = f"""
WITH seen AS (
    SELECT DISTINCT facility_id, make_date("year", "month", 1) AS starts, patient_id
    FROM {_SERVICE_CONTACTS} WHERE patient_id IS NOT NULL),
this_month AS (SELECT *, starts = min(starts) OVER (PARTITION BY facility_id, patient_id) AS is_first FROM seen),
month_before AS (SELECT facility_id, (starts + INTERVAL 1 MONTH)::DATE AS starts, patient_id, true AS came FROM seen)
SELECT facility_id, {year_month("starts")}, count(is_first) AS patients, count(*) FILTER (is_first) AS new_patients,
    count(is_first) FILTER (came) AS retained_patients,
    count(*) FILTER (NOT is_first AND came IS NULL) AS returned_patients,
    count(*) FILTER (is_first IS NULL) AS lapsed_patients
FROM this_month FULL JOIN month_before USING (facility_id, starts, patient_id)
WHERE starts < DATE '2024-01-01' GROUP BY ALL
"""
