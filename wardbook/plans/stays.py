"""Inpatient stay analytics: length of stay, occupancy, transfers, readmissions and related visits and lab usage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import (
    DAY,
    HOUR,
    TimeLike,
    Period,
    elapsed,
    floor_time,
    interval_literal,
    month_start,
    next_midnight,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.joins import as_of_join, interval_sums
from wardbook.operators.ordered import (
    first_after,
    last_before,
    with_row_numbers,
    with_running_aggregates,
    with_running_aggregates_split,
    sum_before,
)
from wardbook.operators.series import fill_days
from wardbook.operators.skew import hot_key_predicate, apply_per_key
from wardbook.plans.cohorts import (
    ADMISSION_KEYS,
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    STAY_KEYS,
    filter_not_null,
    reportable_visits,
    stays,
)
from wardbook.plans.lab import STAGE_COLUMNS
from wardbook.schemas import LAB_MEASURES

IS_COMPLETED = "discharged_at >= admitted_at"


def compute_length_of_stay_stats(admissions: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile length of stay per facility and discharge month."""
    stay_lengths = (
        stays(admissions, ADMISSION_KEYS)
        .filter(IS_COMPLETED)
        .select(
            *ADMISSION_KEYS,
            *year_month("discharged_at"),
            elapsed("admitted_at", "discharged_at", DAY).alias("days"),
        )
    )
    skew_detection_df = filter_not_null(admissions, "discharged_at").select(
        "facility_id", *year_month("discharged_at")
    )
    return (
        with_row_numbers(
            stay_lengths,
            FACILITY_MONTH_KEYS,
            ["days", "admission_no"],
            skew_detection_df,
        )
        .groupBy(*FACILITY_MONTH_KEYS)
        .agg(
            *named(
                stays="count(*)",
                mean_days="avg(days)",
                median_days="min(days) FILTER (WHERE 2 * position >= group_size)",
                p90_days="min(days) FILTER (WHERE 10 * position >= 9 * group_size)",
            )
        )
    )


def compute_midnight_census(
    admissions: DataFrame, period: Period, long_stay_days: int = 21
) -> DataFrame:
    """Count inpatients and long stays (``long_stay_days`` or more) per facility at each midnight of the period.

    Each stay contributes three deltas to a running total, regardless of its length or whether it is still open.
    """
    stay_intervals = (
        filter_not_null(stays(admissions, ADMISSION_KEYS), "admitted_at")
        .withColumns(
            {
                "first_night": next_midnight("admitted_at"),
                "gone": F.coalesce(
                    next_midnight("discharged_at"), F.lit(period.last + DAY)
                ),
            }
        )
        .selectExpr("*", f"first_night + {long_stay_days} AS first_long_night")
        .selectExpr(
            "*",
            "int(first_night < gone) AS counts",
            "int(first_long_night < gone) AS counts_long",
        )
    )
    deltas = stay_intervals.selectExpr(
        "facility_id",
        """stack(3, first_night, counts, 0, first_long_night, 0, counts_long, gone, -counts, -counts_long)
           AS (night, change, long_change)""",
    )
    is_by_period_end = f"night <= DATE '{period.last}'"
    daily_deltas = deltas.groupBy(
        "facility_id",
        *named(
            day=f"least(greatest(night, DATE '{period.first}'), DATE '{period.last}')"
        ),
    ).agg(
        *named(
            change=f"sum(if({is_by_period_end}, change, 0))",
            long_change=f"sum(if({is_by_period_end}, long_change, 0))",
        )
    )
    running_window = "OVER (PARTITION BY facility_id ORDER BY day)"
    return fill_days(
        daily_deltas, "facility_id", period, ["change", "long_change"]
    ).select(
        "facility_id",
        *named(
            census_date="day",
            inpatients=f"sum(change) {running_window}",
            long_stays=f"sum(long_change) {running_window}",
        ),
    )


def compute_peak_occupancy(admissions: DataFrame, as_of: TimeLike) -> DataFrame:
    """Compute peak occupancy and when it was first reached, for each facility and month with inpatients.

    Occupancy can peak only at an admission or at the start of the month. Months that start after
    ``as_of`` are included only if they contain an admission.
    """
    stay_intervals = filter_not_null(
        stays(admissions, ADMISSION_KEYS), "admitted_at"
    ).filter("(discharged_at <= admitted_at) IS NOT TRUE")
    events = filter_not_null(
        stay_intervals.selectExpr(
            "facility_id", "stack(2, admitted_at, 1, discharged_at, -1) AS (at, change)"
        ),
        "at",
    )
    as_of_month = f"DATE '{month_start(as_of)}'"
    months = f"sequence(least(trunc(min(admitted_at), 'MM'), {as_of_month}), {as_of_month}, INTERVAL 1 MONTH)"
    month_starts = (
        filter_not_null(admissions.filter(IS_LIVE), *ADMISSION_KEYS)
        .groupBy("facility_id")
        .agg(*named(months=months))
    )
    month_starts = month_starts.selectExpr(
        "facility_id",
        "explode(CAST(months AS ARRAY<TIMESTAMP_NTZ>)) AS at",
        "0 AS change",
    )
    deltas = (
        events.unionByName(month_starts)
        .groupBy("facility_id", "at")
        .agg(*named(change="sum(change)", may_peak="max(change) >= 0"))
    )
    return (
        with_running_aggregates(
            deltas,
            ["facility_id"],
            ["at"],
            {"before": sum_before(F.col("change"))},
            census=admissions,
        )
        .filter("may_peak AND before + change > 0")
        .groupBy("facility_id", *year_month("at"))
        .agg(
            *named(
                peak_inpatients="max(before + change)",
                peak_at="min(struct(-before - change, at)).at",
            )
        )
    )


def count_department_transfers(admissions: DataFrame) -> DataFrame:
    """Count transfers to a department that is new to the stay, per facility, source and destination.

    Departments are ordered by their first record. Later records, such as a correction or the discharge
    record filed under the admitting department, do not count as a transfer back.
    """
    columns = [*ADMISSION_KEYS, "entered_at", "dept_code"]
    records = filter_not_null(admissions.filter(IS_LIVE), *columns).select(*columns)

    def get_earliest_records(df: DataFrame) -> DataFrame:
        return df.groupBy(*ADMISSION_KEYS, "dept_code").agg(
            *named(entered_at="min(entered_at)")
        )

    aggregates = {"from_dept": last_before(F.col("dept_code"))}
    return (
        with_running_aggregates(
            records,
            ADMISSION_KEYS,
            ["entered_at", "dept_code"],
            aggregates,
            combine=get_earliest_records,
        )
        .filter("from_dept IS NOT NULL")
        .groupBy("facility_id", "from_dept", *named(to_dept="dept_code"))
        .agg(*named(transfers="count(*)"))
    )


def compute_readmission_rates(
    admissions: DataFrame, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute discharges, readmissions and the readmission rate per facility and discharge month.

    A readmission starts at most ``within`` after discharge, at any facility. Readmissions to the same
    facility are also counted separately.
    """
    events = (
        filter_not_null(stays(admissions), "admitted_at")
        .selectExpr(
            *STAY_KEYS,
            f"stack(2, admitted_at, false, if({IS_COMPLETED}, discharged_at, NULL), true) AS (at, is_end)",
        )
        .filter("at IS NOT NULL")
    )
    # Admissions sort first on timestamp ties, so a discharge only matches strictly later admissions.
    order_by = ["at", "is_end", "admission_no"]
    next_admission = first_after(F.expr("if(is_end, NULL, at)"))
    is_hot_key = hot_key_predicate(
        filter_not_null(admissions, *STAY_KEYS), ["patient_id"]
    )
    events = with_running_aggregates_split(
        is_hot_key,
        events,
        ["patient_id"],
        [*order_by, "facility_id"],
        {"next_anywhere": next_admission},
    )
    events = with_running_aggregates_split(
        is_hot_key,
        events,
        ["patient_id", "facility_id"],
        order_by,
        {"next_here": next_admission},
    )
    return (
        events.filter("is_end")
        .withColumn("deadline", F.col("at") + interval_literal(within))
        .groupBy("facility_id", *year_month("at"))
        .agg(
            *named(
                discharges="count(*)",
                readmitted="count_if(next_anywhere <= deadline)",
                readmitted_here="count_if(next_here <= deadline)",
            )
        )
        .selectExpr("*", "readmitted / discharges AS readmission_rate")
    )


def care_episodes(admissions: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Merge each patient's completed stays that are at most ``max_gap`` apart into episodes, across facilities."""
    return apply_per_key(
        filter_not_null(admissions.filter(IS_LIVE), *STAY_KEYS),
        ["patient_id"],
        lambda records: _build_episodes(records, max_gap),
    )


def _build_episodes(admissions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize admission records into care episodes.

    Stays that start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated.
    The window then processes one row per bucket and facility, however many stays a patient ID has.
    """
    bucketed_stays = (
        stays(admissions)
        .filter(IS_COMPLETED)
        .groupBy(
            "patient_id",
            "facility_id",
            floor_time("admitted_at", max_gap).alias("span"),
        )
        .agg(
            *named(
                started_at="min(admitted_at)",
                ended_at="max(discharged_at)",
                stays="count(*)",
            )
        )
        .withColumn("open_until", F.col("ended_at") + interval_literal(max_gap))
    )
    window_prefix = "PARTITION BY patient_id ORDER BY started_at, facility_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        bucketed_stays.selectExpr(
            "*",
            f"started_at > max(open_until) OVER ({window_prefix} 1 PRECEDING) AS after_gap",
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS episode"
        )
        .groupBy("patient_id", "episode")
        .agg(
            *named(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                stays="sum(stays)",
                facilities_used="count(DISTINCT facility_id)",
            )
        )
        .drop("episode")
    )


def join_preceding_visits(
    admissions: DataFrame,
    visits: DataFrame,
    archive: DataFrame,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Join each stay to the patient's latest outpatient visit at any facility, up to ``lookback`` before admission."""
    admitted_stays = filter_not_null(stays(admissions), "admitted_at").drop(
        "discharged_at"
    )
    patient_visits = filter_not_null(
        reportable_visits(visits, archive), "patient_id", "entered_at"
    )
    patient_visits = patient_visits.selectExpr(
        "patient_id", "entered_at AS visit_at", "visit_no"
    )
    skew_detection_df = patient_visits.select("patient_id").unionByName(
        filter_not_null(admissions, "patient_id").select("patient_id")
    )
    joined = as_of_join(
        admitted_stays,
        patient_visits,
        ["patient_id"],
        "admitted_at",
        "visit_at",
        lookback,
        skew_detection_df,
    )
    wait_hours = elapsed("visit_at", "admitted_at", HOUR).alias("wait_hours")
    return joined.select(*STAY_KEYS, "admitted_at", "visit_no", "visit_at", wait_hours)


def compute_lab_usage(
    admissions: DataFrame, requisitions: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Count requests, samples and results for requisitions due during each stay. Open stays end at ``as_of``."""
    join_keys = ["patient_id", "facility_id"]
    stay_intervals = filter_not_null(stays(admissions), "admitted_at").withColumn(
        "discharged_at", F.coalesce("discharged_at", timestamp_ntz_literal(as_of))
    )
    stage_flags = {
        measure: f"int({column} IS NOT NULL)"
        for measure, column in STAGE_COLUMNS.items()
    }
    requests = filter_not_null(requisitions, *join_keys, "required_at").select(
        *join_keys, "required_at", *named(**stage_flags)
    )
    skew_detection_df = requests.select(*join_keys).unionByName(
        filter_not_null(admissions, *join_keys).select(*join_keys)
    )
    bounds = ("admitted_at", "discharged_at")
    return interval_sums(
        stay_intervals,
        requests,
        join_keys,
        bounds,
        "required_at",
        LAB_MEASURES,
        skew_detection_df,
    ).drop(*bounds)


def sample_stays_for_audit(
    admissions: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly one in ``one_in`` of each facility's discharged stays, rounding up.

    Stays are ordered by a hash of the seed and admission key, so the sample is reproducible on any cluster.
    """
    discharged_stays = filter_not_null(
        stays(admissions, ADMISSION_KEYS), "discharged_at"
    ).drop("admitted_at")
    hashed_stays = discharged_stays.selectExpr(
        "*", f"xxhash64({seed:d}L, facility_id, admission_no) AS lot"
    )
    return (
        with_row_numbers(
            hashed_stays, ["facility_id"], ["lot", "admission_no"], census=admissions
        )
        .filter(f"(position - 1) * {one_in:d} < group_size")
        .selectExpr(*discharged_stays.columns, "group_size AS facility_stays")
    )
