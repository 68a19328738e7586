"""Named queries on inpatient records and discharge summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.periods import TimeLike, month_start, timestamp_ntz_literal
from wardbook.jobs.maintenance import CurrentAdmissions
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import inpatient, summaries
from wardbook.plans.cohorts import FacilityIds
from wardbook.queries.common import AS_OF, read, read_for_report


def inpatient_monthly_report(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Report last month's admissions, discharges, summaries and completion percentage per facility."""
    tables = read_for_report(
        spark, data_dir, as_of, "admissions", "patient_profiles", "facilities"
    )
    return inpatient.monthly_report(*tables, as_of, facility_ids)


def admission_counts(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count distinct admissions in last month's records, including admission months that the full report drops."""
    return inpatient.count_admissions(
        inpatient.reported_records(*read(spark, data_dir, "admissions"), as_of)
    )


def discharge_counts(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count discharges and distinct discharged stays in last month's records."""
    return inpatient.count_discharges(
        inpatient.reported_records(*read(spark, data_dir, "admissions"), as_of)
    )


def discharge_summary_counts(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count distinct discharges with a finished summary in last month's records."""
    admissions, profiles = read(spark, data_dir, "admissions", "patient_profiles")
    return inpatient.count_summaries(
        inpatient.reported_records(admissions, as_of), profiles
    )


def department_completion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by discharge summary completion rate within each facility and month."""
    return inpatient.department_ranking(
        *read(spark, data_dir, "admissions", "patient_profiles")
    )


def missing_summary_worklist(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return discharged stays without a finished summary, ranked oldest first within each facility."""
    return summaries.build_worklist(
        *read(spark, data_dir, "admissions", "patient_profiles"), as_of
    )


def summary_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discharge-to-summary delays per facility and month."""
    return summaries.compute_timeliness(
        *read(spark, data_dir, "admissions", "patient_profiles")
    )


def misfiled_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished summaries that match no stay, with the likely reason."""
    return summaries.find_unmatched_summaries(
        *read(spark, data_dir, "admissions", "patient_profiles")
    )


def admissions_current_state(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the current record for each stay by loading the closed months, then upserting the open month."""
    (admissions,) = read(spark, data_dir, "admissions")
    is_recent = F.col("entered_at") >= timestamp_ntz_literal(month_start(as_of))
    current_admissions = CurrentAdmissions(Warehouse.scratch(spark))
    current_admissions.merge(
        admissions.filter(~is_recent | F.col("entered_at").isNull())
    )
    current_admissions.merge(admissions.filter(is_recent))
    return current_admissions.read()
