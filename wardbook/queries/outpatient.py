"""Named queries on outpatient visits."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import estimates, outpatient
from wardbook.plans.cohorts import FacilityIds
from wardbook.queries.common import (
    VISIT_TABLES,
    AS_OF,
    FIRST_DAY,
    get_elapsed_period,
    read,
    read_for_report,
)
from wardbook.sources.tables import VersionedTable


def outpatient_monthly(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Count last month's new, returning, total and prescription visits per facility."""
    tables = read_for_report(spark, data_dir, as_of, *VISIT_TABLES, "facilities")
    return outpatient.monthly_report(*tables, as_of, facility_ids)


def outpatient_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outpatient metrics per facility, with month-over-month change and year-to-date totals."""
    return outpatient.monthly_trend(*read(spark, data_dir, *VISIT_TABLES, "facilities"))


def late_visit_restatement(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Report how late-arriving visits restated each month's total over the 15 nightly runs after month end."""
    return outpatient.restatements(*read(spark, data_dir, *VISIT_TABLES), as_of)


def registration_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the new-or-returning flag matches the patient's visit history."""
    return outpatient.registration_flag_check(*read(spark, data_dir, *VISIT_TABLES))


def patient_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention per facility, with cohorts defined by month of first visit."""
    return outpatient.return_cohorts(*read(spark, data_dir, *VISIT_TABLES))


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_day: TimeLike = FIRST_DAY,
) -> DataFrame:
    """Count daily visits per facility and flag anomalies that suggest a feed outage or bulk data entry."""
    return outpatient.volume_anomalies(
        *read(spark, data_dir, *VISIT_TABLES), get_elapsed_period(as_of, first_day)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct outpatients at four aggregation levels from sketches stored per facility and month."""
    sketches = VersionedTable(
        Warehouse.scratch(spark).folder / "patient_sketches", estimates.PATIENT_SKETCHES
    )
    sketches.replace(estimates.patient_sketches(*read(spark, data_dir, *VISIT_TABLES)))
    return estimates.distinct_patients(sketches.read())
