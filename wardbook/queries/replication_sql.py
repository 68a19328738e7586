"""SQL equivalents of the replication queries."""

from wardbook.queries.common_sql import NOW
from wardbook.schemas import REPLICATED_TABLES, SOURCE_TABLES

_SOURCE_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {SOURCE_TABLES[table].names[0]} AS record_no, facility_id, entered_at
    FROM {table}"""
    for table in REPLICATED_TABLES
)

_SOURCE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {position} AS column_no, '{column}' AS source_column, count(*) AS row_count,
        count(nullif({column}::VARCHAR, '')) AS not_empty FROM {table}"""
    for table in REPLICATED_TABLES
    for position, column in enumerate(SOURCE_TABLES[table].names, 1)
)

_SOURCE_STATS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {len(SOURCE_TABLES[table])} AS width, count(*) AS row_count FROM {table}"
    for table in REPLICATED_TABLES
)

_TARGETS = "(VALUES ('primary'), ('secondary')) targets(target)"
_IDENTIFIER_PATTERN = "'[A-Za-z_][A-Za-z0-9_]*'"

CATALOG_TABLES = (
    "SELECT DISTINCT table_name FROM sync_catalog WHERE table_name IS NOT NULL"
)

CATALOG_COLUMNS = """
SELECT DISTINCT table_name, generate_subscripts(column_names, 1)::INT AS column_no, unnest(column_names) AS column_name
FROM sync_catalog WHERE scope_id = 100 AND table_name IS NOT NULL
"""


def build_catalog_validation_sql(catalog: str, column_counts_sql: str) -> str:
    """Build SQL to validate each catalog table. ``column_counts_sql`` selects each source's ``table_name, width``."""
    return f"""
SELECT table_name, catalog_rows,
    CASE WHEN NOT regexp_full_match(table_name, {_IDENTIFIER_PATTERN}) THEN 'bad_name'
         WHEN definitions = 0 THEN 'no_definition'
         WHEN definitions > 1 THEN 'conflicting'
         WHEN len(listed) = 0
           OR len(listed) <> list_unique([lower(n) FOR n IN listed IF regexp_full_match(n, {_IDENTIFIER_PATTERN})])
             THEN 'bad_columns'
         WHEN width IS NULL THEN 'unknown_table'
         WHEN width <> len(listed) THEN 'wrong_length'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN listed END AS column_names
FROM (SELECT table_name, count(*) AS catalog_rows, count(DISTINCT column_names) FILTER (scope_id = 100) AS definitions,
          any_value(column_names) FILTER (scope_id = 100) AS listed
      FROM {catalog} WHERE table_name IS NOT NULL GROUP BY ALL)
LEFT JOIN ({column_counts_sql}) USING (table_name)
"""


CATALOG_VALIDATION = build_catalog_validation_sql("sync_catalog", _SOURCE_STATS)

CHANGE_COUNTS = f"""
SELECT *, row_count > 0 AS has_changes FROM (
    SELECT table_name, lookback_minutes,
        (SELECT count(*) FROM ({_SOURCE_ROWS}) r WHERE r.table_name = s.table_name
            AND entered_at BETWEEN {NOW} - to_minutes(lookback_minutes) AND {NOW}) AS row_count
    FROM ({_SOURCE_STATS}) s, (VALUES (10), (1440)) l(lookback_minutes)
    WHERE table_name IN (SELECT table_name FROM sync_catalog))
"""


def _build_replication_sql(lookback_minutes: int) -> str:
    return f"""
    SELECT table_name, target,
        CASE WHEN verdict <> 'ok' THEN 'failed' WHEN has_changes THEN 'succeeded' ELSE 'skipped' END AS status,
        if(verdict = 'ok', c.row_count, 0) AS row_count
    FROM ({CATALOG_VALIDATION}) v
    LEFT JOIN (FROM ({CHANGE_COUNTS}) WHERE lookback_minutes = {lookback_minutes}) c USING (table_name), {_TARGETS}
    """


CATALOG_REPLICATION = _build_replication_sql(10)

DAILY_REPLICATION = _build_replication_sql(1440)

VISIT_FAN_OUT = f"""
SELECT 'visits' AS table_name, target, if(n > 0, 'succeeded', 'skipped') AS status, n AS row_count
FROM (SELECT count(*) AS n FROM visits WHERE entered_at BETWEEN {NOW} - INTERVAL 1 DAY AND {NOW}), {_TARGETS}
"""

INCREMENTAL_EXTRACT = PARTITIONED_EXTRACT = f"""
SELECT * FROM ({_SOURCE_ROWS})
WHERE entered_at BETWEEN {NOW} - INTERVAL 1 DAY AND {NOW} AND table_name IN (SELECT table_name FROM sync_catalog)
"""

MAPPED_INITIAL_LOAD = f"""
SELECT table_name, column_no, source_column, column_names[column_no] AS target_column, row_count,
    not_empty AS filled_rows
FROM ({_SOURCE_COLUMNS}) JOIN ({CATALOG_VALIDATION}) USING (table_name) WHERE verdict = 'ok'
"""

ADMISSIONS_UNDER_OTHER_NAMES = """
SELECT * FROM admissions a(stay_no, site, patient_id, department, keyed_at, entered_at, left_at, is_valid)
"""

POLLING_GAP_REPORT = """
WITH polled AS (
    SELECT schedule, entered_at::DATE AS entry_day,
        len([t FOR t IN [time_bucket(step, entered_at) + step * k FOR k IN [-1, 0, 1, 2]]
             IF coalesce(received_at, entered_at) <= t AND entered_at BETWEEN t - INTERVAL 10 MINUTE AND t]) AS polls
    FROM visits, (VALUES ('daily', INTERVAL 1 DAY), ('ten_minutes', INTERVAL 10 MINUTE)) s(schedule, step)
    WHERE entered_at IS NOT NULL)
SELECT schedule, entry_day, count(*) AS source_rows, count(*) FILTER (polls = 0) AS missed_rows,
    count(*) FILTER (polls = 1) AS copied_once, count(*) FILTER (polls = 2) AS copied_twice
FROM polled GROUP BY ALL
"""

LOOKBACK_COVERAGE = """
SELECT facility_id, lookback_minutes,
    count(*) FILTER (received_at > entered_at + to_minutes(lookback_minutes)) AS late_rows,
    count(*) AS all_rows, late_rows / all_rows AS late_share
FROM visits, (VALUES (10), (60), (1440), (10080), (43200)) l(lookback_minutes)
WHERE entered_at IS NOT NULL GROUP BY facility_id, lookback_minutes
"""

REPLICATION_CATCH_UP = f"""
SELECT * FROM (
    SELECT *, list_min([t FOR t IN [TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-02', {NOW}]
                        IF coalesce(received_at, entered_at, t) <= t]) AS copied_at
    FROM visits)
WHERE copied_at IS NOT NULL
"""

STREAMED_ADMISSIONS = f"SELECT target, admissions.* FROM admissions, {_TARGETS}"


def _build_pseudonymisation_sql(table: str) -> str:
    retained_columns = [
        column
        for column in SOURCE_TABLES[table].names
        if column not in ("full_name", "address", "health_card", "note")
    ]
    record_no, birth_year = (
        ("NULL", "year(birth_date)")
        if table == "patients"
        else (retained_columns[0], "NULL")
    )
    return f"""
    SELECT '{table}' AS table_name, {record_no}::BIGINT AS record_no, sha256('trial:' || patient_id) AS patient_key,
        facility_id, entered_at, {birth_year}::INT AS birth_year,
        {" + ".join(f"({column} IS NOT NULL)::INT" for column in retained_columns)} AS filled_values
    FROM {table}"""


PSEUDONYMISED_COPY = " UNION ALL ".join(
    _build_pseudonymisation_sql(table)
    for table in REPLICATED_TABLES
    if table != "facilities"
)
