"""The monthly inpatient report: admissions, discharges and discharge summaries.

Records are filtered by entry date but counted in the month of the admission or discharge,
so one run can report several months. Each of the three measures has its own rule for
duplicate records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.functions.numbers import rounded_percent
from wardbook.functions.periods import TimeLike, previous_month, year_month
from wardbook.functions.sql import named
from wardbook.operators.joins import scalar_lookup
from wardbook.operators.merge import latest_per_key, union_all
from wardbook.plans.cohorts import (
    ADMISSION_KEYS,
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    STAY_KEYS,
    FacilityIds,
    filter_by_facilities,
    candidate_summaries,
    filter_not_null,
    with_summary,
)
from wardbook.schemas import INPATIENT_MEASURES

# Sort columns for an admission's records. The record that sorts last is the current one.
RECORD_ORDER = [
    "entered_at",
    "discharged_at",
    "admitted_at",
    "dept_code",
    "patient_id",
    "is_valid",
]


def reported_records(
    admissions: DataFrame,
    as_of: TimeLike,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Return valid records entered in the month before ``as_of``, excluding its last day by default."""
    period = previous_month(as_of, include_last_day)
    return (
        filter_by_facilities(admissions, facility_ids)
        .filter(IS_LIVE)
        .filter(period.holds("entered_at"))
    )


def admission_events(records: DataFrame) -> DataFrame:
    """Select the deduplication key: an admission counts once per department and ``day``, treating nulls as equal."""
    return records.selectExpr(
        "facility_id", "dept_code", "admission_no", "to_date(admitted_at) AS day"
    )


def count_admissions(records: DataFrame) -> DataFrame:
    """Count distinct ``admissions`` per facility and admission month. Undated admissions get a null month."""
    events = admission_events(records).distinct()
    return events.groupBy("facility_id", *year_month("day")).agg(
        *named(admissions="count(*)")
    )


def count_discharges(records: DataFrame) -> DataFrame:
    """Count discharges with an admission number (including duplicates) and distinct stays per facility and month."""
    return (
        filter_not_null(records, "discharged_at")
        .groupBy("facility_id", *year_month("discharged_at"))
        .agg(
            *named(
                discharges="count(admission_no)",
                distinct_stays="count(DISTINCT admission_no)",
            )
        )
    )


def count_completion(
    records: DataFrame, profiles: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count ``discharges`` and ``summaries`` per facility and month, optionally per department via ``within``.

    Every discharge record counts, but a summary counts once per department and day. Records are
    pre-aggregated before the join to documents, so duplicates do not inflate the join.
    """
    discharges = (
        filter_not_null(records, "admission_no", "discharged_at")
        .groupBy(*STAY_KEYS, "dept_code", *named(day="to_date(discharged_at)"))
        .agg(*named(records="count(*)"))
    )
    return (
        with_summary(discharges, profiles)
        .groupBy(*ADMISSION_KEYS, "dept_code", "day")
        .agg(*named(records="sum(records)", has_summary="bool_or(has_summary)"))
        .groupBy("facility_id", *within, *year_month("day"))
        .agg(*named(discharges="sum(records)", summaries="count_if(has_summary)"))
    )


def count_summaries(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct discharges with a finished summary per facility and month, omitting zero counts."""
    return (
        count_completion(records, candidate_summaries(records, profiles))
        .filter("summaries > 0")
        .drop("discharges")
    )


def join_counts(admission_counts: DataFrame, completion: DataFrame) -> DataFrame:
    """Inner-join the three measures. A month missing any of them is dropped rather than reported as 0."""
    return admission_counts.join(
        completion.filter("summaries > 0"), FACILITY_MONTH_KEYS
    )


def monthly_report(
    admissions: DataFrame,
    profiles: DataFrame,
    facilities: DataFrame,
    as_of: TimeLike,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Compute the three measures and the completion percentage per facility and month, sorted by month number.

    A facility missing from the master table is kept with a null name; one listed twice raises an error.
    """
    records = reported_records(admissions, as_of, facility_ids, include_last_day)
    completion = count_completion(
        records,
        candidate_summaries(records, filter_by_facilities(profiles, facility_ids)),
    )
    return _format_report(
        join_counts(count_admissions(records), completion), facilities
    )


def report_from_matches(
    records: DataFrame, matches: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Build the monthly report from reported ``records`` that have already been matched to their documents.

    ``matches`` holds the admission keys, ``dept_code`` and ``day`` of each discharge with a summary,
    and may contain duplicates.
    """
    deduplicated = matches.select(*ADMISSION_KEYS, "dept_code", "day").distinct()
    discharges = filter_not_null(records, "admission_no", "discharged_at")
    indicator_dfs = [
        deduplicated.select(
            "facility_id", *year_month("day"), *named(discharges="0", summaries="1")
        ),
        discharges.select(
            "facility_id",
            *year_month("discharged_at"),
            *named(discharges="1", summaries="0"),
        ),
    ]
    sum_exprs = named(discharges="sum(discharges)", summaries="sum(summaries)")
    completion = union_all(indicator_dfs).groupBy(FACILITY_MONTH_KEYS).agg(*sum_exprs)
    return _format_report(
        join_counts(count_admissions(records), completion), facilities
    )


def _format_report(measures: DataFrame, facilities: DataFrame) -> DataFrame:
    return (
        scalar_lookup(measures, facilities, "facility_id", "facility_name")
        .select("month", "year", "facility_id", "facility_name", *INPATIENT_MEASURES)
        .withColumn("summary_percent", rounded_percent("summaries", "discharges"))
        .orderBy("month", "year", "facility_id")
    )


def department_ranking(admissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank departments by summary completion within each facility and month. Ties share a rank."""
    records = filter_not_null(admissions.filter(IS_LIVE), "facility_id")
    rank_window = (
        "OVER (PARTITION BY facility_id, year, month ORDER BY summary_percent DESC)"
    )
    return (
        count_completion(records, profiles, within=["dept_code"])
        .withColumn("summary_percent", rounded_percent("summaries", "discharges"))
        .selectExpr("*", f"rank() {rank_window} AS completion_rank")
    )


def current_records(admissions: DataFrame) -> DataFrame:
    """Return the latest record per admission, which may be a cancellation. Supports streaming DataFrames."""
    return latest_per_key(
        filter_not_null(admissions, *ADMISSION_KEYS), ADMISSION_KEYS, RECORD_ORDER
    )
