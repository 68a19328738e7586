"""The monthly outpatient report and related visit analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import NEW_REGISTRATION, PRESCRIBED
from wardbook.functions.numbers import rounded_percent
from wardbook.functions.periods import (
    TimeLike,
    Period,
    month_start,
    next_midnight,
    is_last_day_of_month,
    previous_month,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.series import fill_days
from wardbook.operators.skew import apply_per_key
from wardbook.plans.cohorts import (
    FACILITY_MONTH_KEYS,
    FacilityIds,
    filter_by_facilities,
    counted_visits,
    filter_not_null,
    reportable_visits,
    with_facility_name,
)
from wardbook.schemas import OUTPATIENT_MEASURES

IS_NEW = f"reg_flag = {NEW_REGISTRATION}"
IS_RETURNING = f"reg_flag <> {NEW_REGISTRATION}"
IS_PRESCRIBED = f"confirm_status = {PRESCRIBED}"

# Visits with a null registration flag are excluded from every measure.
VISIT_COUNTS = {
    "new_visits": f"count_if({IS_NEW})",
    "returning_visits": f"count_if({IS_RETURNING})",
    "total_visits": "count(reg_flag)",
    "rx_visits": f"count_if(reg_flag IS NOT NULL AND {IS_PRESCRIBED})",
}


def count_visits(visits: DataFrame) -> DataFrame:
    """Aggregate reportable visits into the four outpatient measures per facility and registration month."""
    return visits.groupBy("facility_id", *year_month("entered_at")).agg(
        *named(**VISIT_COUNTS)
    )


def monthly_report(
    visits: DataFrame,
    archive: DataFrame,
    facilities: DataFrame,
    as_of: TimeLike,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Count new, returning, total and prescription visits per known facility for the month before ``as_of``.

    The published report has always excluded the last day of the month; set ``include_last_day`` to count it.
    """
    period = previous_month(as_of, include_last_day)
    cohort = filter_by_facilities(
        reportable_visits(visits, archive), facility_ids
    ).filter(period.holds("entered_at"))
    report = with_facility_name(count_visits(cohort), facilities)
    return report.select(
        "facility_id", "facility_name", *OUTPATIENT_MEASURES, "month", "year"
    )


def monthly_trend(
    visits: DataFrame, archive: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compute full-month measures with the month-over-month change and year-to-date total of visits."""
    monthly_counts = with_facility_name(
        count_visits(counted_visits(visits, archive)), facilities
    )
    previous_month_window = "PARTITION BY facility_id ORDER BY year * 12 + month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return monthly_counts.select(
        "facility_id",
        "facility_name",
        "year",
        "month",
        *OUTPATIENT_MEASURES,
        rounded_percent("rx_visits", "total_visits").alias("rx_percent"),
        *named(
            visit_change=f"total_visits - max(total_visits) OVER ({previous_month_window})",
            year_to_date="sum(total_visits) OVER (PARTITION BY facility_id, year ORDER BY month)",
        ),
    )


def daily_visits(visits: DataFrame, archive: DataFrame, period: Period) -> DataFrame:
    """Count ``visits`` per facility and ``day``, zero-filling gaps for facilities with visits in the period."""
    cohort = counted_visits(visits, archive).filter(period.holds("entered_at"))
    daily_counts = cohort.groupBy("facility_id", *named(day="to_date(entered_at)")).agg(
        *named(visits="count(*)")
    )
    return fill_days(daily_counts, "facility_id", period, ["visits"])


def volume_anomalies(
    visits: DataFrame, archive: DataFrame, period: Period, mad_threshold: float = 5
) -> DataFrame:
    """Flag daily visit counts that are outliers for their facility and weekday.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median, with the MAD
    floored at one visit. Medians keep the outages and bulk entries being detected from skewing the baseline.
    """
    weekday_window = "OVER (PARTITION BY facility_id, dayofweek(day))"
    abs_deviation = "abs(visits - usual_visits)"
    return (
        daily_visits(visits, archive, period)
        .selectExpr("*", f"median(visits) {weekday_window} AS usual_visits")
        .selectExpr("*", f"median({abs_deviation}) {weekday_window} AS usual_deviation")
        .selectExpr(
            "*",
            f"{abs_deviation} > {mad_threshold} * greatest(usual_deviation, 1) AS is_anomaly",
        )
    )


def restatements(
    visits: DataFrame, archive: DataFrame, as_of: TimeLike, run_days: int = 15
) -> DataFrame:
    """Reconstruct each closed month's reported totals for the first ``run_days`` midnight runs after month end.

    A visit is counted only once it is received centrally, so late-arriving visits increase totals between runs.
    """
    in_closed_period = (
        F.col("entered_at") < timestamp_ntz_literal(month_start(as_of))
    ) & ~is_last_day_of_month("entered_at")
    arrivals = (
        counted_visits(visits, archive)
        .filter(in_closed_period)
        .withColumn("first_seen", next_midnight("coalesce(received_at, entered_at)"))
        .groupBy(
            "facility_id",
            *named(
                month_end="last_day(entered_at)",
                first_run=f"least(greatest(datediff(first_seen, last_day(entered_at)), 1), {run_days + 1})",
            ),
        )
        .agg(*named(visits="count(*)"))
    )
    return (
        arrivals.selectExpr("*", f"explode(sequence(1, {run_days})) AS run")
        .groupBy(
            "facility_id", *named(run_date="month_end + run"), *year_month("month_end")
        )
        .agg(
            *named(
                total_visits="sum(if(first_run <= run, visits, 0))",
                added_visits="sum(if(first_run = run, visits, 0)) FILTER (WHERE run > 1)",
                pending_visits="sum(if(first_run > run, visits, 0))",
            )
        )
    )


def registration_flag_check(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Count visits per facility and month by registration flag and whether each is the patient's first there."""
    patient_visits = filter_not_null(counted_visits(visits, archive), "patient_id")
    return (
        apply_per_key(
            patient_visits, ["facility_id", "patient_id"], _first_visits_per_patient
        )
        .groupBy(*FACILITY_MONTH_KEYS)
        .agg(
            *named(
                new_and_first="sum(first_new)",
                new_but_seen="sum(all_new - first_new)",
                returning_but_first="sum(first_returning)",
                returning_and_seen="sum(all_returning - first_returning)",
            )
        )
    )


def _first_visits_per_patient(flagged: DataFrame) -> DataFrame:
    """Count all visits and first visits by registration flag, per facility, patient and month."""
    monthly_counts = (
        flagged.groupBy("facility_id", "patient_id", "entered_at")
        .agg(*named(new=f"count_if({IS_NEW})", returning=f"count_if({IS_RETURNING})"))
        .groupBy("facility_id", "patient_id", *year_month("entered_at"))
        .agg(
            *named(
                all_new="sum(new)",
                all_returning="sum(returning)",
                first_new="min_by(new, entered_at)",
                first_returning="min_by(returning, entered_at)",
            )
        )
    )
    is_first_month = "row_number() OVER (PARTITION BY patient_id, facility_id ORDER BY year, month) = 1"
    return monthly_counts.withColumns(
        {
            name: F.expr(f"if({is_first_month}, {name}, 0)")
            for name in ("first_new", "first_returning")
        }
    )


def return_cohorts(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute monthly patient retention per facility, with cohorts defined by the month of first visit."""
    patient_months = filter_not_null(
        counted_visits(visits, archive), "patient_id"
    ).selectExpr("facility_id", "patient_id", "trunc(entered_at, 'MM') AS visit_month")
    return (
        patient_months.distinct()
        .selectExpr(
            "*",
            "min(visit_month) OVER (PARTITION BY facility_id, patient_id) AS cohort_month",
        )
        .groupBy(
            "facility_id",
            "cohort_month",
            *named(months_since="int(months_between(visit_month, cohort_month))"),
        )
        .agg(*named(active_patients="count(*)"))
        .selectExpr(
            "*",
            "max(active_patients) OVER (PARTITION BY facility_id, cohort_month) AS cohort_size",
        )
    )
