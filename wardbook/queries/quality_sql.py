"""The data quality queries in plain SQL."""

from wardbook.queries.common_sql import (
    ALL_VISITS,
    COUNTED_VISITS,
    VALID_INPATIENT_RECORDS,
    NOW,
    hours,
    year_month,
)
from wardbook.schemas import ACTIVITY_TABLES, PATIENT_PROFILES, SOURCE_TABLES

ADMISSIONS_VALIDATION = f"""
SELECT *, [p FOR p IN [
    CASE WHEN facility_id IS NULL OR admission_no IS NULL OR patient_id IS NULL THEN 'missing_key' END,
    CASE WHEN facility_id IS NOT NULL AND NOT EXISTS (FROM facilities f WHERE f.facility_id = a.facility_id)
        THEN 'unknown_facility' END,
    CASE WHEN entered_at IS NULL OR admitted_at IS NULL THEN 'missing_time' END,
    CASE WHEN entered_at > {NOW} OR admitted_at > {NOW} OR discharged_at > {NOW} THEN 'future_time' END,
    CASE WHEN discharged_at < admitted_at THEN 'negative_stay' END,
    CASE WHEN coalesce(is_valid, -1) NOT IN (0, 1) THEN 'bad_flag' END] IF p IS NOT NULL] AS problems
FROM admissions a
"""

_CSV_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(PATIENT_PROFILES))
_NUMERIC_COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in PATIENT_PROFILES.fields[:7]
}
_UNQUOTED_COLUMNS = ", ".join(
    f"""nullif(if(r.{name} LIKE '"%', replace(r.{name}[2:-2], '""', '"'), r.{name}), '') AS {name}"""
    for name in PATIENT_PROFILES.names
)
_HAS_INVALID_NUMBER = " OR ".join(
    rf"""({name} IS NOT NULL AND (NOT regexp_full_match({name}, '-?[0-9]+(\.0)?')
        OR try_cast(split_part({name}, '.', 1) AS {sql_type}) IS NULL))"""
    for name, sql_type in _NUMERIC_COLUMN_TYPES.items()
)
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_NUMERIC_CASTS = ", ".join(
    f"if(status = 'loaded', try_cast(split_part({name}, '.', 1) AS {sql_type}), NULL) AS {name}"
    for name, sql_type in _NUMERIC_COLUMN_TYPES.items()
)

STAGED_LINES_LOAD = f"""
WITH fields AS (
    SELECT file_id, line_no, shaped, {_UNQUOTED_COLUMNS}
    FROM (SELECT *, regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') AS shaped,
              regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', {PATIENT_PROFILES.names}) AS r
          FROM staged_lines WHERE line_no <> 1)),
checked AS (
    SELECT *, CASE WHEN NOT shaped THEN 'bad_shape' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
                   WHEN entered_at IS NOT NULL AND (NOT regexp_full_match(entered_at, '{_TIMESTAMP_PATTERN}')
                       OR entered_at < '0001' OR try_cast(entered_at AS TIMESTAMP) IS NULL) THEN 'bad_time'
                   ELSE 'loaded' END AS status
    FROM fields)
SELECT file_id, line_no, status, {_NUMERIC_CASTS},
    if(status = 'loaded', try_cast(entered_at AS TIMESTAMP), NULL) AS entered_at,
    if(status = 'loaded', note, NULL) AS note
FROM checked
"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_rows, count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
        count(DISTINCT {name}) AS distinct_values,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_value_rows
    FROM {table}""" for table in ACTIVITY_TABLES for name in SOURCE_TABLES[table].names
)

UNKNOWN_REFERENCE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(t.{name}) AS null_rows,
        count(m.{name}) AS known_rows, count(t.{name}) - count(m.{name}) AS unknown_rows,
        count(DISTINCT t.{name}) - count(DISTINCT m.{name}) AS unknown_ids
    FROM {table} t LEFT JOIN {master_table} m ON m.{name} = t.{name}"""
    for table in ACTIVITY_TABLES
    for name, master_table in (
        ("facility_id", "facilities"),
        ("patient_id", "patients"),
    )
)

LIVE_ARCHIVE_OVERLAP = """
SELECT v.visit_no AS visit_no, count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS archive_rows,
    count(DISTINCT v) = 1 AS identical,
    count(v.reg_flag) FILTER (v.is_valid = 1 AND v.visit_type <> 3) AS counted_rows,
    greatest(counted_rows - 1, 0) AS excess_rows
FROM (SELECT v, true AS live FROM visits v UNION ALL SELECT v, false FROM visits_archive v)
WHERE v.visit_no IS NOT NULL GROUP BY v.visit_no HAVING live_rows > 0 AND archive_rows > 0
"""

LAST_DAY_OMISSION = f"""
SELECT service, facility_id, {year_month("entered_at")},
    count(*) FILTER (day(entered_at + INTERVAL 1 DAY) > 1) AS reported_rows,
    count(*) FILTER (day(entered_at + INTERVAL 1 DAY) = 1) AS omitted_rows,
    count(*) FILTER (day(entered_at + INTERVAL 1 DAY) = 1) / count(*) AS omitted_share
FROM (SELECT 'outpatient' AS service, facility_id, entered_at FROM {COUNTED_VISITS}
      UNION ALL SELECT 'inpatient', facility_id, entered_at FROM {VALID_INPATIENT_RECORDS} WHERE entered_at IS NOT NULL)
GROUP BY ALL
"""

FEED_SILENCES = f"""
WITH entries AS (
    SELECT 'visits' AS table_name, facility_id, entered_at FROM {ALL_VISITS}
    UNION SELECT 'admissions', facility_id, entered_at FROM admissions
    UNION SELECT 'patient_profiles', facility_id, entered_at FROM patient_profiles
    UNION SELECT 'requisitions', facility_id, entered_at FROM requisitions),
gaps AS (
    SELECT table_name, facility_id, entered_at AS silent_since,
        lead(entered_at) OVER (PARTITION BY table_name, facility_id ORDER BY entered_at) AS resumed_at
    FROM entries WHERE facility_id IS NOT NULL AND entered_at <= {NOW})
SELECT *, {hours("silent_since", f"coalesce(resumed_at, {NOW})")} / 24 AS silent_days
FROM gaps WHERE silent_days >= 3 AND coalesce(resumed_at, {NOW}) > '2023-07-01'
"""
