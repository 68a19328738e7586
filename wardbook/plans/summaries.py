"""Discharge summaries that are missing, late or filed under the wrong stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import DRAFT, FINISHED
from wardbook.functions.periods import (
    HOUR,
    TimeLike,
    elapsed,
    run_clock,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.ordered import with_row_numbers
from wardbook.operators.skew import lookup_join
from wardbook.plans.cohorts import (
    ADMISSION_KEYS,
    IS_LIVE,
    IS_SUMMARY,
    STAY_KEYS,
    finished_summaries,
    filter_not_null,
    stays,
    with_summary,
)
from wardbook.sources.scratch import materialize


def build_worklist(
    admissions: DataFrame, profiles: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Return stays discharged before ``as_of`` without a finished summary, ranked oldest first per facility."""
    summary_status = (
        profiles.filter(IS_SUMMARY)
        .groupBy(*STAY_KEYS)
        .agg(
            *named(
                finished=f"bool_or(profile_status = {FINISHED})",
                drafted=f"bool_or(profile_status = {DRAFT})",
            )
        )
    )
    discharged_stays = stays(admissions).filter(
        F.col("discharged_at") < timestamp_ntz_literal(as_of)
    )
    pending_stays = (
        discharged_stays.join(summary_status, STAY_KEYS, "left")
        .filter("finished IS NOT TRUE")
        .selectExpr(*STAY_KEYS, "discharged_at", "drafted IS TRUE AS has_draft")
    )
    ranked_stays = with_row_numbers(
        pending_stays,
        ["facility_id"],
        ["discharged_at", "admission_no", "patient_id"],
        census=admissions,
    )
    return ranked_stays.selectExpr(
        *pending_stays.columns,
        f"datediff(DATE '{run_clock(as_of).date()}', discharged_at) AS days_open",
        "position AS queue_position",
    )


def compute_timeliness(admissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute discharge-to-summary delays per facility and month. Summaries written before discharge have zero delay."""
    return (
        with_summary(filter_not_null(stays(admissions), "discharged_at"), profiles)
        .withColumn("hours", elapsed("discharged_at", "summary_at", HOUR))
        .withColumn("delay", F.expr("if(hours < 0, 0, hours)"))
        .groupBy("facility_id", *year_month("discharged_at"))
        .agg(
            *named(
                stays="count(*)",
                with_summary="count(delay)",
                within_24h="count_if(delay <= 24)",
                mean_delay_hours="avg(delay)",
                max_delay_hours="max(delay)",
            )
        )
    )


def find_unmatched_summaries(admissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return finished summaries that match no stay, with the likely ``reason``. These do not count toward completion."""
    valid_admissions = admissions.filter(IS_LIVE)
    summaries = finished_summaries(profiles).select("profile_no", *STAY_KEYS)
    unmatched = lookup_join(
        summaries,
        valid_admissions.select(*STAY_KEYS).distinct(),
        STAY_KEYS,
        "left_anti",
    )
    distinct_unmatched = materialize(unmatched.distinct(), "stray-summaries")

    with_reasons = distinct_unmatched
    for reason, join_keys in {
        "other_patient": ADMISSION_KEYS,
        "other_facility": ["admission_no", "patient_id"],
    }.items():
        reason_lookup = (
            valid_admissions.select(*join_keys)
            .distinct()
            .withColumn(reason, F.lit(reason))
        )
        with_reasons = lookup_join(
            with_reasons, reason_lookup, join_keys, census=distinct_unmatched
        )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in STAY_KEYS)
    return with_reasons.selectExpr(
        *summaries.columns,
        f"if({has_null_key}, 'missing_key', coalesce(other_patient, other_facility, 'no_stay')) AS reason",
    )
