"""Shared cohort definitions for visits, stays and discharge summaries, used by every report."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import DISCHARGE_SUMMARY, FINISHED, LIVE, UNREPORTED_VISIT_TYPE
from wardbook.functions.sql import named
from wardbook.operators.key_filter import prefilter_by_keys

# Admission numbers are only unique within a facility. Documents must also match on the patient ID.
ADMISSION_KEYS = ["facility_id", "admission_no"]
STAY_KEYS = [*ADMISSION_KEYS, "patient_id"]
FACILITY_MONTH_KEYS = ["facility_id", "year", "month"]

IS_LIVE = f"is_valid = {LIVE}"
IS_REPORTABLE_VISIT = f"{IS_LIVE} AND visit_type <> {UNREPORTED_VISIT_TYPE}"
IS_SUMMARY = f"{IS_LIVE} AND profile_type = {DISCHARGE_SUMMARY}"

FacilityIds = Collection[int] | None


def filter_by_facilities(df: DataFrame, facility_ids: FacilityIds) -> DataFrame:
    """Filter to the given facilities, or to any non-null ``facility_id`` if ``facility_ids`` is None."""
    if facility_ids is None:
        return df.filter("facility_id IS NOT NULL")
    return df.filter(F.col("facility_id").isin(list(facility_ids)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_facility_name(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``facility_name`` to counts per facility and month, as if it had been joined before aggregating.

    Facilities missing from the master table are dropped, and those listed twice are double-counted.
    """
    sum_exprs = {
        name: f"sum({name})"
        for name in counts.columns
        if name not in FACILITY_MONTH_KEYS
    }
    joined = counts.join(
        facilities.select("facility_id", "facility_name"), "facility_id"
    )
    return joined.groupBy(*FACILITY_MONTH_KEYS, "facility_name").agg(
        *named(**sum_exprs)
    )


def reportable_visits(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Return valid current and archived visits of a reportable type. A visit in both tables appears twice."""
    return visits.unionByName(archive).filter(IS_REPORTABLE_VISIT)


def counted_visits(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the reportable visits included in totals: those with a facility, entry time and registration flag."""
    return filter_not_null(
        reportable_visits(visits, archive), "facility_id", "entered_at", "reg_flag"
    )


def stays(
    admissions: DataFrame, keys: Sequence[str] = STAY_KEYS, **extra_aggs: str
) -> DataFrame:
    """Aggregate valid records to one row per stay, with the earliest ``admitted_at`` and latest ``discharged_at``.

    ``extra_aggs`` maps additional output columns to SQL aggregate expressions.
    """
    records = filter_not_null(admissions.filter(IS_LIVE), *keys)
    return records.groupBy(*keys).agg(
        *named(
            admitted_at="min(admitted_at)",
            discharged_at="max(discharged_at)",
            **extra_aggs,
        )
    )


def finished_summaries(profiles: DataFrame) -> DataFrame:
    """Filter documents to valid, finished discharge summaries."""
    return profiles.filter(f"{IS_SUMMARY} AND profile_status = {FINISHED}")


def candidate_summaries(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Prefilter finished summaries to those that may match a discharge in ``records``, regardless of entry time.

    This lets a monthly report shuffle only that month's summaries instead of the full history.
    """
    join_keys = ["admission_no", "facility_id", "patient_id"]
    return prefilter_by_keys(
        finished_summaries(profiles),
        filter_not_null(records, "discharged_at"),
        join_keys,
    )


def with_summary(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``has_summary`` flag and ``summary_at``, the entry time of the stay's first finished summary."""
    summaries_by_stay = finished_summaries(profiles).groupBy(*STAY_KEYS)
    first_summaries = summaries_by_stay.agg(
        *named(has_summary="true", summary_at="min(entered_at)")
    )
    return df.join(first_summaries, STAY_KEYS, "left").withColumn(
        "has_summary", F.expr("has_summary IS NOT NULL")
    )
