"""The replica queries in plain SQL."""

from wardbook.schemas import ACTIVITY_TABLES, PATIENTS

_EMPTY_STRINGS_AS_NULL = (
    "* REPLACE (nullif(full_name, '') AS full_name, nullif(address, '') AS address)"
)
_MASTER = f"(SELECT {_EMPTY_STRINGS_AS_NULL} FROM patients)"
_REPLICA = f"(SELECT {_EMPTY_STRINGS_AS_NULL} FROM patients_replica)"
# Cast via VARCHAR because DuckDB rounds high-precision decimals incorrectly when casting directly to DOUBLE.
_AS_DOUBLES = "* REPLACE (health_card::VARCHAR::DOUBLE AS health_card, deposit::VARCHAR::DOUBLE AS deposit)"

REPLICA_UPSERT = f"""
WITH winners AS (
    SELECT * FROM {_MASTER} m WHERE NOT EXISTS (
        FROM patients_replica r
        WHERE r.patient_id = m.patient_id AND r.entered_at > coalesce(m.entered_at, TIMESTAMP '-infinity')))
SELECT * FROM winners
UNION SELECT * FROM patients_replica WHERE patient_id NOT IN (SELECT patient_id FROM winners)
"""

_COLUMN_DIFFS = ", ".join(
    f"CASE WHEN m.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in PATIENTS.names
)

REPLICA_RECONCILIATION = f"""
WITH newest AS (
    SELECT * FROM {_REPLICA} QUALIFY rank() OVER (PARTITION BY patient_id ORDER BY entered_at DESC NULLS LAST) = 1),
compared AS (
    SELECT patient_id, list_sort(list_distinct(flatten(list([{_COLUMN_DIFFS}])))) AS changed
    FROM {_MASTER} m JOIN newest r USING (patient_id) GROUP BY ALL),
copies AS (SELECT patient_id, count(*) AS n FROM patients_replica GROUP BY ALL)
SELECT patient_id,
    CASE WHEN n IS NULL THEN 'missing' WHEN changed IS NULL THEN 'extra'
         WHEN len(changed) = 0 THEN 'equal' ELSE 'different' END AS verdict,
    coalesce(n, 0) AS replica_rows, coalesce(changed, []) AS changed_columns
FROM (SELECT patient_id FROM patients UNION SELECT patient_id FROM patients_replica)
LEFT JOIN copies USING (patient_id) LEFT JOIN compared USING (patient_id)
"""

REPLICA_CONTROL_TOTALS = f"""
WITH m AS {_MASTER}, r AS {_REPLICA},
sides AS (
    SELECT 'source' AS side, * FROM m UNION ALL SELECT 'replica', * FROM r
    UNION ALL SELECT 'unmatched', * FROM (FROM m EXCEPT ALL FROM r)
    UNION ALL SELECT 'unmatched', * FROM (FROM r EXCEPT ALL FROM m))
SELECT facility_id, entered_at::DATE AS entry_day,
    count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'replica') AS replica_rows,
    coalesce(sum(deposit) FILTER (side = 'source'), 0)::DECIMAL(22, 2) AS source_deposit,
    coalesce(sum(deposit) FILTER (side = 'replica'), 0)::DECIMAL(22, 2) AS replica_deposit,
    NOT bool_or(side = 'unmatched') AS in_sync
FROM sides GROUP BY ALL
"""

REPLICA_VERSION_HISTORY = f"""
WITH states AS (
    SELECT * FROM (SELECT *, 0 AS side FROM {_MASTER} UNION ALL SELECT *, 1 FROM {_REPLICA})
    WHERE entered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, entered_at
                               ORDER BY side, deposit DESC NULLS LAST, address DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY patient_id ORDER BY entered_at)
    QUALIFY row_number() OVER w = 1 OR address IS DISTINCT FROM lag(address) OVER w
        OR deposit IS DISTINCT FROM lag(deposit) OVER w)
SELECT patient_id, (row_number() OVER w)::INT AS version_no, address, deposit, entered_at AS valid_from,
    lead(entered_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY patient_id ORDER BY entered_at)
"""

VISITS_ARCHIVAL = """
SELECT CASE WHEN entered_at < '2024-01-01' THEN 'visits_archive' ELSE 'visits' END AS table_name, * FROM visits
UNION ALL SELECT 'visits_archive', * FROM visits_archive a
WHERE NOT EXISTS (FROM visits v WHERE v.visit_no = a.visit_no AND v.entered_at < '2024-01-01')
"""

CSV_STAGE_ROUND_TRIP = f"SELECT * FROM {_MASTER}"

DOCUMENTS_THROUGH_CSV = (
    "SELECT * REPLACE (nullif(note, '') AS note) FROM patient_profiles"
)

DECIMAL_TO_DOUBLE_LOSS = f"""
SELECT {_AS_DOUBLES}, p.health_card::VARCHAR::DOUBLE::HUGEINT <> p.health_card::HUGEINT AS card_changed FROM patients p
"""

REPLICA_AS_DOUBLES = f"SELECT {_AS_DOUBLES} FROM patients_replica"

_PATIENT_REFERENCES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, facility_id, patient_id FROM {table}"
    for table in ("patients_replica", *ACTIVITY_TABLES)
)

REPLICA_PATIENT_PURGE = f"""
WITH purged AS (SELECT patient_id AS gone FROM patients_replica EXCEPT SELECT patient_id FROM patients)
SELECT table_name, facility_id, count(gone) AS removed_rows, count(DISTINCT gone) AS removed_patients,
    count(*) - count(gone) AS kept_rows
FROM ({_PATIENT_REFERENCES}) LEFT JOIN purged ON gone = patient_id GROUP BY ALL
"""
