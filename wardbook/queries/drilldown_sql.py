"""Reference SQL for the drilldown queries."""

from wardbook.queries import common_sql as sql
from wardbook.queries.inpatient_sql import (
    ADMISSION_COUNTS,
    DEPARTMENT_COMPLETION_RANKING,
    DISCHARGE_COUNTS,
    INPATIENT_MONTHLY_REPORT,
)
from wardbook.queries.operations_sql import SUCCESSFUL_LOADS
from wardbook.schemas import REPLICATED_TABLES

_VISITS = sql.REPORTABLE_VISITS
_DISCHARGED = "(SELECT * FROM admissions WHERE discharged_at IS NOT NULL)"

REPORTABLE_VISITS = f"SELECT * FROM {_VISITS}"

VISITS_WITH_FACILITY_NAME = f"""
SELECT facility_id, visit_no, v.entered_at, facility_name FROM {_VISITS} v JOIN facilities USING (facility_id)
"""

VISIT_REGISTRATION_KINDS = f"""
SELECT visit_no, reg_flag, if(reg_flag IS NULL, 'uncounted', if(reg_flag = 1, 'new', 'returning')) AS kind
FROM {_VISITS}
"""

VISIT_PRESCRIPTION_FLAGS = f"""
SELECT visit_no, confirm_status, (confirm_status IS NOT DISTINCT FROM 2)::INT AS prescribed FROM {_VISITS}
"""

VISIT_FLAGS_PER_TYPE = f"SELECT visit_type, {sql.VISIT_COUNTS} FROM {sql.ALL_VISITS} WHERE is_valid = 1 GROUP BY ALL"

VISIT_REPORTING_MONTHS = f"SELECT visit_no, entered_at, last_day(entered_at) + 1 AS reported_in FROM {_VISITS}"

VISIT_REPORT_CUTOFFS = f"""
SELECT visit_no, entered_at, last_day(entered_at) AS cutoff, entered_at::DATE <> cutoff AS is_reported FROM {_VISITS}
"""

LIVE_AND_ARCHIVED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, facility_id, {sql.year_month("entered_at")}, {sql.VISIT_COUNTS}
    FROM {table} WHERE is_valid = 1 AND visit_type <> 3 GROUP BY ALL"""
    for table in ("visits", "visits_archive")
)

VISITS_PER_MONTH = f"SELECT facility_id, {sql.year_month('entered_at')}, {sql.VISIT_COUNTS} FROM {_VISITS} GROUP BY ALL"

NETWORK_VISITS_PER_MONTH = f"SELECT {sql.year_month('entered_at')}, {sql.VISIT_COUNTS} FROM {_VISITS} GROUP BY ALL"

PRESCRIPTIONS_PER_THOUSAND = f"""
SELECT facility_id, "year", "month", total_visits AS visits,
    ((2_000_000_000 * rx_visits + total_visits) // nullif(2 * total_visits, 0) * 0.000001)::DECIMAL(10, 6)
        AS rx_per_thousand
FROM ({VISITS_PER_MONTH})
"""

ADMISSION_REGISTER = """
SELECT facility_id, admission_no, patient_id, dept_code AS department, admitted_at AS came_at, discharged_at AS left_at
FROM admissions
"""

REPORTED_INPATIENT_RECORDS = f"SELECT * FROM {sql.REPORTED_RECORDS}"

ADMISSION_DAYS = 'SELECT facility_id, dept_code, admission_no, admitted_at::DATE AS "day" FROM admissions'

DISTINCT_ADMISSIONS = f"""
SELECT facility_id, dept_code, admission_no, admitted_at::DATE AS "day" FROM {sql.REPORTED_RECORDS} GROUP BY ALL
"""

ADMISSIONS_PER_DEPARTMENT = f"""
SELECT facility_id, dept_code, count(*) AS admissions FROM (SELECT DISTINCT * FROM ({ADMISSION_DAYS})) GROUP BY ALL
"""

ADMISSION_COUNTS_WITH_NAME = f"""
SELECT a.*, facility_name FROM ({ADMISSION_COUNTS}) a LEFT JOIN facilities USING (facility_id)
"""

DISCHARGE_RECORDS = f"SELECT * FROM {_DISCHARGED}"

DISCHARGE_MONTHS = f"SELECT facility_id, admission_no, {sql.year_month('discharged_at')} FROM {_DISCHARGED}"

DISCHARGE_MONTH_LABELS = f"""
SELECT facility_id, admission_no, strftime(discharged_at, '%Y') AS year_label,
    strftime(discharged_at, '%m') AS month_label
FROM {_DISCHARGED}
"""

DISCHARGE_PERIOD_NUMBERS = f"""
SELECT facility_id, admission_no, (100 * year(discharged_at) + month(discharged_at))::DECIMAL(8, 0) AS period
FROM {_DISCHARGED}
"""

SUMMARISED_DISCHARGE_RECORDS = f"SELECT * FROM {_DISCHARGED} s WHERE {sql.HAS_SUMMARY}"

FINISHED_SUMMARIES = f"SELECT * FROM {sql.SUMMARIES}"

SUMMARY_COMPLETION = f"""
SELECT *, {sql.percent("summaries", "discharges")} AS summary_percent FROM (
    SELECT facility_id, "year", "month", sum(discharges)::BIGINT AS discharges, sum(summaries)::BIGINT AS summaries
    FROM ({DEPARTMENT_COMPLETION_RANKING}) GROUP BY ALL)
"""

INPATIENT_COUNTS = f"""
SELECT facility_id, "year", "month", admissions, discharges, summaries FROM ({INPATIENT_MONTHLY_REPORT})
"""

UNREPORTED_ADMISSIONS = f"""
SELECT facility_id, count(*) AS lost_months, sum(admissions)::BIGINT AS lost_admissions
FROM (({ADMISSION_COUNTS}) EXCEPT SELECT facility_id, "year", "month", admissions FROM ({INPATIENT_COUNTS}))
GROUP BY ALL
"""

DISCHARGE_COUNTS_IN_LOAD_ORDER = (
    f'{DISCHARGE_COUNTS} ORDER BY "month", "year", facility_id'
)

FIRST_REPORTED_FACILITY = (
    f"SELECT facility_id, facility_name FROM ({INPATIENT_MONTHLY_REPORT} LIMIT 1)"
)

ALL_REQUISITIONS = "SELECT * FROM requisitions"

REPORTED_REQUISITIONS = f"SELECT * FROM requisitions WHERE {sql.REQUIRED_LAST_MONTH}"

REQUISITIONS_DUE_TODAY = (
    f"SELECT * FROM requisitions WHERE required_at::DATE = {sql.TODAY}"
)

REQUISITIONS_BOOKED_AHEAD = f"""
SELECT request_no, facility_id, required_at, {sql.NOW} AS run_at FROM requisitions WHERE required_at > {sql.NOW}
"""

REQUISITION_MONTHS = """
SELECT request_no, facility_id, date_trunc('month', required_at)::DATE AS report_month FROM requisitions
"""

LAB_STAGES_PER_TEST = (
    f"SELECT test_code, {sql.LAB_COUNTS} FROM requisitions GROUP BY ALL"
)

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in REPLICATED_TABLES
)

RECENT_REQUISITIONS = f"""
SELECT * FROM requisitions WHERE epoch_us({sql.NOW}) - epoch_us(entered_at) BETWEEN 0 AND 600000000
"""

VISIT_LOOKBACKS = """
SELECT visit_no, entered_at, received_at - INTERVAL 10 MINUTE AS looks_back_to,
    entered_at >= looks_back_to AS is_in_reach
FROM visits
"""

DOCUMENTS_AS_DELIVERED = (
    "SELECT * REPLACE (nullif(note, '') AS note) FROM patient_profiles"
)

SUCCESS_MESSAGES = f"SELECT outcome_id, message FROM ({SUCCESSFUL_LOADS})"
