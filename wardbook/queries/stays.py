"""Named queries for inpatient stays."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike, Period, run_clock
from wardbook.plans import stays
from wardbook.queries.common import VISIT_TABLES, AS_OF, FIRST_DAY, read


def length_of_stay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile length of stay per facility and discharge month."""
    return stays.compute_length_of_stay_stats(*read(spark, data_dir, "admissions"))


def midnight_bed_census(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_day: TimeLike = FIRST_DAY,
) -> DataFrame:
    """Count inpatients and long stays per facility at each midnight."""
    census_period = Period(run_clock(first_day).date(), run_clock(as_of).date())
    return stays.compute_midnight_census(
        *read(spark, data_dir, "admissions"), census_period
    )


def peak_bed_occupancy(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Compute peak occupancy per facility and month, which a midnight census can understate."""
    return stays.compute_peak_occupancy(*read(spark, data_dir, "admissions"), as_of)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between departments. The monthly report treats each as an additional admission."""
    return stays.count_department_transfers(*read(spark, data_dir, "admissions"))


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate, counting readmissions to any facility in the network."""
    return stays.compute_readmission_rates(*read(spark, data_dir, "admissions"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent stays into care episodes so referrals do not count as new cases."""
    return stays.care_episodes(*read(spark, data_dir, "admissions"))


def visit_before_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stay to the patient's latest outpatient visit in the 30 days before admission."""
    return stays.join_preceding_visits(
        *read(spark, data_dir, "admissions", *VISIT_TABLES)
    )


def inpatient_lab_usage(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count lab requests, samples and results for each stay."""
    return stays.compute_lab_usage(
        *read(spark, data_dir, "admissions", "requisitions"), as_of
    )


def discharge_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 5% random sample of each facility's discharged stays for manual audit."""
    return stays.sample_stays_for_audit(
        *read(spark, data_dir, "admissions"), one_in=20, seed=seed
    )
