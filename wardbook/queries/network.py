"""Named queries across services and facilities."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike
from wardbook.jobs.contacts import ContactSummaries
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import estimates, matching, network, patients
from wardbook.queries.common import (
    VISIT_TABLES,
    AS_OF,
    FIRST_DAY,
    get_elapsed_period,
    read,
)
from wardbook.sources.source import ParquetSource

_SERVICES = (*VISIT_TABLES, "admissions", "requisitions")


def daily_activity_series(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_day: TimeLike = FIRST_DAY,
) -> DataFrame:
    """Count visits, admissions, discharges and lab requests for every facility and day."""
    return network.daily_activity(
        *read(spark, data_dir, *_SERVICES, "facilities"),
        get_elapsed_period(as_of, first_day)
    )


def facility_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score facilities by their centrality in the patient flow graph."""
    return network.flow_rank(*read(spark, data_dir, *VISIT_TABLES, "admissions"))


def approx_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients shared by each pair of facilities."""
    return estimates.shared_patients(*read(spark, data_dir, *_SERVICES))


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered patient with their outpatient, inpatient and laboratory activity."""
    return patients.summarize_patient_activity(
        *read(spark, data_dir, "patients", *_SERVICES)
    )


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs that appear in more than 0.1% of all rows, such as shared placeholder IDs."""
    return patients.find_frequent_patients(read(spark, data_dir, *_SERVICES))


def linked_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of patient IDs linked by shared admissions or health cards."""
    return patients.find_linked_patient_groups(
        *read(spark, data_dir, "patients", "admissions", "patient_profiles")
    )


def duplicate_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations under different patient IDs, which inflate the new patient count."""
    return matching.find_duplicate_registrations(*read(spark, data_dir, "patients"))


def patients_served_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct patient counts per service and across services from stored daily summaries."""
    summaries = ContactSummaries(Warehouse.scratch(spark))
    summaries.summarise(ParquetSource(spark, data_dir))
    return summaries.patients_served()


def patient_turnover(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Compute exact new, retained, returned and lapsed patient counts per facility and month from stored summaries."""
    summaries = ContactSummaries(Warehouse.scratch(spark))
    summaries.summarise(ParquetSource(spark, data_dir))
    return summaries.turnover(as_of)
