"""Schema definitions for the source tables and audit logs.

All timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

# Row entry timestamp, used by incremental replication to detect new rows.
ENTRY_TIME_COLUMN = "entered_at"


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an unexpected data type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + columns(**types).fields)


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if any expected column is missing or has the wrong data type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


FACILITIES = columns(
    facility_id=BIGINT,
    facility_name=TEXT,
    region_name=TEXT,
    is_valid=INT,
    entered_at=TIME,
)

VISITS = columns(
    visit_no=BIGINT,
    facility_id=BIGINT,
    patient_id=BIGINT,
    entered_at=TIME,
    received_at=TIME,
    is_valid=INT,
    visit_type=INT,
    reg_flag=INT,
    confirm_status=INT,
)

ADMISSIONS = columns(
    admission_no=BIGINT,
    facility_id=BIGINT,
    patient_id=BIGINT,
    dept_code=INT,
    entered_at=TIME,
    admitted_at=TIME,
    discharged_at=TIME,
    is_valid=INT,
)

PATIENT_PROFILES = columns(
    profile_no=BIGINT,
    facility_id=BIGINT,
    admission_no=BIGINT,
    patient_id=BIGINT,
    profile_status=INT,
    profile_type=INT,
    is_valid=INT,
    entered_at=TIME,
    note=TEXT,
)

REQUISITIONS = columns(
    request_no=BIGINT,
    facility_id=BIGINT,
    patient_id=BIGINT,
    test_code=INT,
    entered_at=TIME,
    required_at=TIME,
    collected_at=TIME,
    validated_at=TIME,
)

PATIENTS = columns(
    patient_id=BIGINT,
    facility_id=BIGINT,
    health_card=DecimalType(20, 0),
    full_name=TEXT,
    birth_date=DATE,
    address=TEXT,
    deposit=DecimalType(12, 2),
    is_insured=BOOLEAN,
    is_valid=INT,
    entered_at=TIME,
)

SYNC_CATALOG = columns(table_name=TEXT, column_names=ArrayType(TEXT), scope_id=BIGINT)

OUTPATIENT_MEASURES = ["new_visits", "returning_visits", "total_visits", "rx_visits"]
INPATIENT_MEASURES = ["admissions", "discharges", "summaries"]
LAB_MEASURES = ["lab_requests", "samples_collected", "reports_generated"]

FACILITY_STATS = columns(
    facility_id=BIGINT,
    facility_name=TEXT,
    **dict.fromkeys(OUTPATIENT_MEASURES, BIGINT),
    month=INT,
    year=INT,
    **dict.fromkeys(INPATIENT_MEASURES + LAB_MEASURES, BIGINT),
    snapshot_date=DATE,
)

STAGED_LINES = columns(file_id=BIGINT, line_no=INT, line_text=TEXT)

TASK_OUTCOMES = columns(
    outcome_id=BIGINT,
    run_id=BIGINT,
    job_id=TEXT,
    task_id=TEXT,
    run_at=TIME,
    status=TEXT,
    error_message=TEXT,
    retry_count=INT,
    facility_id=BIGINT,
    facility_name=TEXT,
    table_name=TEXT,
    target=TEXT,
    row_count=BIGINT,
)

AUDIT_SUCCESS = columns(
    outcome_id=BIGINT,
    job_id=TEXT,
    run_at=TIME,
    message=TEXT,
    facility_id=BIGINT,
    facility_name=TEXT,
)

AUDIT_FAILURE = columns(
    outcome_id=BIGINT,
    task_id=TEXT,
    job_id=TEXT,
    run_at=TIME,
    error_message=TEXT,
    retry_count=INT,
    facility_id=BIGINT,
    facility_name=TEXT,
)

NOTICES = columns(
    outcome_id=BIGINT, job_id=TEXT, task_id=TEXT, run_at=TIME, subject=TEXT, body=TEXT
)

SOURCE_TABLES = {
    "facilities": FACILITIES,
    "visits": VISITS,
    "visits_archive": VISITS,
    "admissions": ADMISSIONS,
    "patient_profiles": PATIENT_PROFILES,
    "requisitions": REQUISITIONS,
    "patients": PATIENTS,
    "patients_replica": PATIENTS,
    "sync_catalog": SYNC_CATALOG,
    "facility_stats": FACILITY_STATS,
    "staged_lines": STAGED_LINES,
    "task_outcomes": TASK_OUTCOMES,
}

ACTIVITY_TABLES = (
    "visits",
    "visits_archive",
    "admissions",
    "patient_profiles",
    "requisitions",
)

# Timestamp column that determines a row's reporting month. Documents are counted regardless of entry time.
REPORT_TIME_COLUMNS = dict.fromkeys(
    ("visits", "visits_archive", "admissions"), ENTRY_TIME_COLUMN
) | {"requisitions": "required_at"}

# Tables replicated by the named queries. Jobs replicate every catalog table unless given an explicit list.
REPLICATED_TABLES = ("facilities", "patients", *ACTIVITY_TABLES)
