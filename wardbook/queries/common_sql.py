"""Shared fragments of the named queries' reference SQL, fixed to the default as-of time."""

NOW = "TIMESTAMP '2024-01-15 00:00:00'"
TODAY = "DATE '2024-01-15'"
ENTERED_LAST_MONTH = "entered_at::DATE BETWEEN DATE '2023-12-01' AND DATE '2023-12-30'"
REQUIRED_LAST_MONTH = (
    "required_at::DATE BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'"
)

ALL_VISITS = "(SELECT * FROM visits UNION ALL SELECT * FROM visits_archive)"
REPORTABLE_VISITS = (
    f"(SELECT * FROM {ALL_VISITS} WHERE is_valid = 1 AND visit_type <> 3)"
)
COUNTED_VISITS = f"""(SELECT * FROM {REPORTABLE_VISITS}
    WHERE reg_flag IS NOT NULL AND facility_id IS NOT NULL AND entered_at IS NOT NULL)"""

VALID_INPATIENT_RECORDS = (
    "(SELECT * FROM admissions WHERE is_valid = 1 AND facility_id IS NOT NULL)"
)
REPORTED_RECORDS = (
    f"(SELECT * FROM {VALID_INPATIENT_RECORDS} WHERE {ENTERED_LAST_MONTH})"
)
SUMMARIES = "(SELECT * FROM patient_profiles WHERE is_valid = 1 AND profile_status = 2 AND profile_type = 16)"
STAY_JOIN_CONDITION = "d.facility_id = s.facility_id AND d.admission_no = s.admission_no AND d.patient_id = s.patient_id"
HAS_SUMMARY = f"EXISTS (SELECT 1 FROM {SUMMARIES} d WHERE {STAY_JOIN_CONDITION})"

PATIENT_STAYS = f"""(
    SELECT facility_id, admission_no, patient_id, min(admitted_at) AS started, max(discharged_at) AS ended
    FROM {VALID_INPATIENT_RECORDS} WHERE admission_no IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)"""
STAYS_BY_ADMISSION_NO = f"""(
    SELECT facility_id, admission_no, min(admitted_at) AS started, max(discharged_at) AS ended
    FROM {VALID_INPATIENT_RECORDS} WHERE admission_no IS NOT NULL GROUP BY ALL)"""

DISTINCT_OUTCOMES = "(SELECT DISTINCT * FROM task_outcomes)"

VISIT_COUNTS = """count(*) FILTER (reg_flag = 1) AS new_visits, count(*) FILTER (reg_flag <> 1) AS returning_visits,
    count(reg_flag) AS total_visits, count(reg_flag) FILTER (confirm_status = 2) AS rx_visits"""
LAB_COUNTS = """count(request_no) AS lab_requests, count(collected_at) AS samples_collected,
    count(validated_at) AS reports_generated"""


def year_month(column: str) -> str:
    return f'year({column})::INT AS "year", month({column})::INT AS "month"'


def percent(numerator: str, denominator: str) -> str:
    """Build a SQL expression for an integer percentage, rounded half up."""
    divisor = f"nullif({denominator}, 0)"
    return f"(100 * {numerator} // {divisor} + (2 * (100 * {numerator} % {divisor}) >= {divisor})::INT)::BIGINT"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def date_spine(end_date: str) -> str:
    """Build a subquery with one row per day from the default start date through ``end_date``."""
    return f"""(SELECT d::DATE AS "day" FROM generate_series(DATE '2023-07-01', DATE '{end_date}', INTERVAL 1 DAY) g(d))"""
