"""The monthly laboratory report and analyses of the underlying requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numbers import rounded_percent
from wardbook.functions.periods import (
    DAY,
    MICROSECOND,
    TimeLike,
    epoch_micros,
    previous_month,
    run_clock,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.key_filter import semi_join
from wardbook.operators.skew import apply_per_key
from wardbook.plans.cohorts import (
    IS_LIVE,
    FacilityIds,
    filter_by_facilities,
    filter_not_null,
    with_facility_name,
)
from wardbook.schemas import LAB_MEASURES

# The stages are counted independently: a result counts even if no collection was recorded.
STAGE_COLUMNS = {
    "lab_requests": "request_no",
    "samples_collected": "collected_at",
    "reports_generated": "validated_at",
}
STAGE_COUNTS = {
    measure: f"count({column})" for measure, column in STAGE_COLUMNS.items()
}

# Exclusive upper bound, in days, on the age of an open request in each band.
AGE_BANDS = {"under_1d": 1, "under_7d": 7, "under_30d": 30}
OLDEST_BAND = "older"


def count_stages(requisitions: DataFrame) -> DataFrame:
    """Count requests, samples and results per facility and month of ``required_at``."""
    valid_df = filter_not_null(requisitions, "facility_id", "required_at")
    return valid_df.groupBy("facility_id", *year_month("required_at")).agg(
        *named(**STAGE_COUNTS)
    )


def monthly_report(
    requisitions: DataFrame,
    facilities: DataFrame,
    as_of: TimeLike,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Count requests, samples and results per known facility for the full month before ``as_of``."""
    cohort = filter_by_facilities(requisitions, facility_ids).filter(
        previous_month(as_of).holds("required_at")
    )
    return with_facility_name(count_stages(cohort), facilities).select(
        *LAB_MEASURES, "facility_id", "facility_name"
    )


def funnel_rollup(requisitions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Roll up the monthly measures and the percentage of requests with a result by facility, region and network."""
    counts = count_stages(requisitions).join(
        facilities.select("facility_id", "region_name"), "facility_id"
    )
    keys = ["region_name", "facility_id", "year", "month"]
    rollup = counts.groupingSets(
        [keys, ["region_name", "year", "month"], ["year", "month"]], *keys
    ).agg(
        *named(
            level="decode(grouping(region_name) + grouping(facility_id), 0, 'facility', 1, 'region', 'network')",
            **{name: f"sum({name})" for name in LAB_MEASURES},
        )
    )
    percent = rounded_percent("reports_generated", "lab_requests").alias(
        "report_percent"
    )
    return rollup.select("level", *keys, *LAB_MEASURES, percent)


def backlog_aging(requisitions: DataFrame, as_of: TimeLike) -> DataFrame:
    """Count requests that are due but have no result at ``as_of``, per facility, stage and age band."""
    as_of = run_clock(as_of)
    now = timestamp_ntz_literal(as_of)
    required_at = F.col("required_at")
    has_result = (F.col("validated_at") <= now).eqNullSafe(True)
    stage = F.when(F.col("collected_at") <= now, "awaiting_result").otherwise(
        "awaiting_sample"
    )
    bands = [
        F.when(required_at > timestamp_ntz_literal(as_of - days * DAY), band)
        for band, days in AGE_BANDS.items()
    ]
    return (
        filter_not_null(requisitions, "facility_id")
        .filter((required_at <= now) & ~has_result)
        .groupBy(
            "facility_id",
            stage.alias("stage"),
            F.coalesce(*bands, F.lit(OLDEST_BAND)).alias("age_band"),
        )
        .agg(*named(open_rows="count(*)", oldest_required_at="min(required_at)"))
    )


def repeat_tests(
    requisitions: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count orders within ``max_gap`` of a prior order for the same patient and test, per facility and test."""
    order_cols = ["patient_id", "test_code", "facility_id", "required_at"]
    orders = filter_not_null(requisitions, *order_cols).select(*order_cols)
    return (
        apply_per_key(
            orders,
            ["patient_id", "test_code"],
            lambda df: _repeats_per_patient(df, max_gap),
        )
        .groupBy("facility_id", "test_code")
        .agg(
            *named(
                test_orders="sum(orders)",
                repeat_orders="sum(repeats)",
                repeat_patients="count_if(repeats > 0)",
            )
        )
    )


def _repeats_per_patient(orders: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count distinct ``orders`` and ``repeats`` per patient, test and facility.

    Orders are pre-aggregated to one row per facility and time bucket of width ``max_gap``, so only those
    rows are sorted. Every order in a row except the earliest is a repeat. The earliest is also a repeat if
    another facility has an earlier order in the bucket, or the previous bucket's last order is within ``max_gap``.
    """
    width_micros = max_gap // MICROSECOND
    keys = ["patient_id", "test_code", "facility_id"]
    buckets = (
        orders.select(*keys, epoch_micros("required_at").alias("at"))
        .distinct()
        .groupBy(
            *keys, *named(span=f"(at - pmod(at, {width_micros})) DIV {width_micros}")
        )
        .agg(*named(orders="count(*)", earliest="min(at)", latest="max(at)"))
    )
    window_prefix = "PARTITION BY patient_id, test_code ORDER BY span RANGE BETWEEN"
    bucket_min = f"min(earliest) OVER ({window_prefix} CURRENT ROW AND CURRENT ROW)"
    prev_bucket_max = f"max(latest) OVER ({window_prefix} 1 PRECEDING AND 1 PRECEDING)"
    return (
        buckets.selectExpr(
            "*",
            f"earliest > {bucket_min} OR earliest - {prev_bucket_max} <= {width_micros} AS follows",
        )
        .groupBy(*keys)
        .agg(
            *named(orders="sum(orders)", repeats="sum(if(follows, orders, orders - 1))")
        )
    )


def inpatient_requests(requisitions: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return requests from patients with a valid admission record at the same facility, regardless of stay dates."""
    return semi_join(
        requisitions, admissions.filter(IS_LIVE), ["patient_id", "facility_id"]
    )
