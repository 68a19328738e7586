"""Facility statistics snapshots that combine outpatient, inpatient and laboratory measures in a wide table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import TimeLike, Period, previous_month, run_clock
from wardbook.functions.sql import named
from wardbook.plans import inpatient, lab, outpatient
from wardbook.plans.cohorts import (
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    FacilityIds,
    filter_by_facilities,
    candidate_summaries,
    reportable_visits,
    with_facility_name,
)
from wardbook.schemas import (
    ACTIVITY_TABLES,
    FACILITY_STATS,
    INPATIENT_MEASURES,
    LAB_MEASURES,
    OUTPATIENT_MEASURES,
)

SNAPSHOT_INPUTS = ("facilities", *ACTIVITY_TABLES)
MEASURES = OUTPATIENT_MEASURES + INPATIENT_MEASURES + LAB_MEASURES


def build_daily_snapshot(
    tables: Mapping[str, DataFrame],
    as_of: TimeLike,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Build a snapshot dated ``as_of`` with the previous month's statistics from the ``SNAPSHOT_INPUTS`` tables."""
    statistics = _aggregate_measures(
        tables,
        previous_month(as_of, include_last_day),
        previous_month(as_of),
        facility_ids,
    )
    return statistics.withColumn(
        "snapshot_date", F.lit(run_clock(as_of).date())
    ).select(FACILITY_STATS.names)


def build_month_end_snapshots(
    tables: Mapping[str, DataFrame], months: Period, facility_ids: FacilityIds = None
) -> DataFrame:
    """Build snapshots for multiple full months in one pass, each dated the first day of the following month."""
    statistics = _aggregate_measures(tables, months, months, facility_ids)
    snapshot_date = F.expr("add_months(make_date(year, month, 1), 1)")
    return statistics.withColumn("snapshot_date", snapshot_date).select(
        FACILITY_STATS.names
    )


def _aggregate_measures(
    tables: Mapping[str, DataFrame],
    entry_period: Period,
    lab_period: Period,
    facility_ids: FacilityIds,
) -> DataFrame:
    """Return one row per known facility and month with visits. Measures are null for services with no data."""
    filtered_tables = {
        name: filter_by_facilities(tables[name], facility_ids)
        for name in ACTIVITY_TABLES
    }
    visits = reportable_visits(
        filtered_tables["visits"], filtered_tables["visits_archive"]
    ).filter(entry_period.holds("entered_at"))
    admissions = (
        filtered_tables["admissions"]
        .filter(IS_LIVE)
        .filter(entry_period.holds("entered_at"))
    )

    def filter_to_entry_month(event_column: str) -> DataFrame:
        return admissions.filter(
            f"trunc({event_column}, 'MM') = trunc(entered_at, 'MM')"
        )

    summaries = candidate_summaries(admissions, filtered_tables["patient_profiles"])
    inpatient_counts = inpatient.join_counts(
        inpatient.count_admissions(filter_to_entry_month("admitted_at")),
        inpatient.count_completion(filter_to_entry_month("discharged_at"), summaries),
    )
    lab_counts = lab.count_stages(
        filtered_tables["requisitions"].filter(lab_period.holds("required_at"))
    )
    return (
        with_facility_name(outpatient.count_visits(visits), tables["facilities"])
        .join(inpatient_counts, FACILITY_MONTH_KEYS, "left")
        .join(lab_counts, FACILITY_MONTH_KEYS, "left")
    )


def finalize_monthly_statistics(statistics: DataFrame) -> DataFrame:
    """Consolidate daily snapshots into one final row per facility and reporting month.

    Each measure takes its latest non-null value, or the maximum if retries wrote several on that day. This
    preserves earlier values after a lost update while still applying later downward corrections.
    """
    latest_values = {
        name: f"max(if({name} IS NULL, NULL, struct(snapshot_date, {name}))).{name}"
        for name in MEASURES
    }
    return statistics.groupBy(*FACILITY_MONTH_KEYS).agg(
        *named(
            **latest_values,
            load_days="count(DISTINCT snapshot_date)",
            last_snapshot_date="max(snapshot_date)",
        )
    )


def detect_drift(
    statistics: DataFrame, recomputed: DataFrame, month: date
) -> DataFrame:
    """Return the measures for ``month`` whose recomputed value differs from the latest stored value.

    If a value or an entire facility is missing from one side, that side is reported as null.
    """
    stored = finalize_monthly_statistics(
        statistics.filter(f"year = {month.year} AND month = {month.month}")
    )
    stored = stored.selectExpr(
        *FACILITY_MONTH_KEYS, f"struct({', '.join(MEASURES)}) AS stored"
    )
    stack_args = ", ".join(f"'{name}', stored.{name}, {name}" for name in MEASURES)
    return (
        recomputed.join(stored, FACILITY_MONTH_KEYS, "full")
        .selectExpr(
            *FACILITY_MONTH_KEYS,
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, stored_value, source_value)",
        )
        .filter("NOT (stored_value <=> source_value)")
    )
