"""Named queries on laboratory requests."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike
from wardbook.plans import estimates, lab
from wardbook.plans.cohorts import FacilityIds
from wardbook.queries.common import AS_OF, read, read_for_report


def lab_monthly(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Count last month's requests, collected samples and validated results per facility."""
    tables = read_for_report(spark, data_dir, as_of, "requisitions", "facilities")
    return lab.monthly_report(*tables, as_of, facility_ids)


def lab_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly request, sample and result counts at the facility, region and network levels."""
    return lab.funnel_rollup(*read(spark, data_dir, "requisitions", "facilities"))


def lab_backlog_aging(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count requests awaiting a sample or a result, per facility and age band."""
    return lab.backlog_aging(*read(spark, data_dir, "requisitions"), as_of)


def repeat_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat orders of a test for the same patient within three days."""
    return lab.repeat_tests(*read(spark, data_dir, "requisitions"))


def approx_lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of sample-to-result turnaround time, per facility and per test."""
    return estimates.lab_turnaround(*read(spark, data_dir, "requisitions"))


def inpatient_lab_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lab requests for patients ever admitted to the requesting facility, for follow-up."""
    return lab.inpatient_requests(*read(spark, data_dir, "requisitions", "admissions"))
