"""Named queries that train models on historical data. Predictive models score last month as a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike, month_start, previous_month
from wardbook.models import forecast, peers, risk
from wardbook.queries.common import (
    VISIT_TABLES,
    AS_OF,
    FIRST_DAY,
    get_elapsed_period,
    read,
)


def outpatient_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_day: TimeLike = FIRST_DAY,
) -> DataFrame:
    """Forecast daily visits per facility for the first two weeks of the month, training on prior months."""
    return forecast.forecast_visits(
        *read(spark, data_dir, *VISIT_TABLES),
        get_elapsed_period(month_start(as_of), first_day)
    )


def missing_summary_risk(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Predict at discharge the risk that a stay will have no summary, so staff can follow up early."""
    return risk.missing_summary_risk(
        *read(spark, data_dir, "admissions", "patient_profiles"), previous_month(as_of)
    )


def length_of_stay_prediction(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Predict length of stay at admission, for bed planning."""
    return risk.predict_length_of_stay(
        *read(spark, data_dir, "admissions", "patients"), previous_month(as_of)
    )


def lab_delay_risk(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Predict at collection the risk that a sample will have no validated result within 24 hours."""
    return risk.lab_delay_risk(
        *read(spark, data_dir, "requisitions"), previous_month(as_of)
    )


def facility_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into four peer groups by activity mix, for benchmarking."""
    return peers.assign_peer_groups(
        peers.activity_mix(
            *read(spark, data_dir, *VISIT_TABLES, "admissions", "requisitions")
        )
    )
