"""Predictions for individual hospital stays and lab samples.

Each function trains on data available before a period and scores the cases in that period. The
actual outcome is returned alongside the prediction, so every run can also evaluate the model.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import (
    DAY,
    Period,
    elapsed,
    interval_literal,
    timestamp_ntz_literal,
)
from wardbook.functions.sql import named
from wardbook.models.linear import with_estimate, with_probability
from wardbook.operators.skew import lookup_join
from wardbook.plans.cohorts import STAY_KEYS, filter_not_null, stays, with_summary

SAMPLE_KEYS = ["facility_id", "request_no", "test_code", "collected_at"]

# Age in years used to centre and scale the age feature, and to impute unknown ages.
_TYPICAL_AGE = 40


def missing_summary_risk(
    admissions: DataFrame, profiles: DataFrame, period: Period
) -> DataFrame:
    """Predict the ``risk`` of having no completed summary for each stay that ends in ``period``.

    The features are facility, discharging department, weekend discharge and whether the stay lasted
    less than a day.
    """
    discharge_dept_expr = (
        "max(struct(dept_code IS NOT NULL, entered_at, dept_code)).dept_code"
    )
    discharged = filter_not_null(
        stays(admissions, dept_code=discharge_dept_expr), "discharged_at"
    )
    features = {
        "facility": "string(facility_id)",
        "department": "string(dept_code)",
        "at_weekend": "weekday(discharged_at) >= 5",
        "is_day_case": "discharged_at < admitted_at + INTERVAL 1 DAY",
    }
    cases = with_summary(discharged, profiles).select(
        *STAY_KEYS,
        "discharged_at",
        *named(summary_missing="NOT has_summary", **features),
    )
    train_df = cases.filter(
        F.col("discharged_at") < timestamp_ntz_literal(period.first)
    )
    scoring_df = cases.filter(period.holds("discharged_at"))
    scored = with_probability(
        train_df, scoring_df, list(features), "summary_missing", "risk"
    )
    return scored.select(*STAY_KEYS, "summary_missing", "risk")


def lab_delay_risk(
    requisitions: DataFrame, period: Period, deadline: timedelta = DAY
) -> DataFrame:
    """Predict the ``risk`` of having no result within ``deadline`` for each sample collected in ``period``.

    The features are test, facility, shift and weekend collection. Training data ends one ``deadline``
    before the period to avoid label leakage, since later outcomes were still unknown when it began.
    """
    features = {
        "facility": "string(facility_id)",
        "test": "string(test_code)",
        "shift": "string(hour(collected_at) DIV 8)",
        "at_weekend": "weekday(collected_at) >= 5",
    }
    is_on_time = F.min("validated_at") <= F.col("collected_at") + interval_literal(
        deadline
    )
    samples = (
        filter_not_null(requisitions, *SAMPLE_KEYS)
        .groupBy(*SAMPLE_KEYS)
        .agg((~is_on_time.eqNullSafe(True)).alias("is_delayed"))
        .select("*", *named(**features))
    )
    train_df = samples.filter(
        F.col("collected_at")
        < timestamp_ntz_literal(period.first) - interval_literal(deadline)
    )
    scoring_df = samples.filter(period.holds("collected_at"))
    scored = with_probability(
        train_df, scoring_df, list(features), "is_delayed", "risk", shrinkage=1.0
    )
    return scored.select(*SAMPLE_KEYS, "is_delayed", "risk")


def predict_length_of_stay(
    admissions: DataFrame, patients: DataFrame, period: Period
) -> DataFrame:
    """Predict the length of stay, as of admission, for each completed stay that starts in ``period``.

    Regresses the log length of stay on admitting department, facility and patient age. The log
    transform targets the median, so a few very long stays do not inflate every prediction.
    """
    admission_dept_expr = "min(struct(entered_at IS NULL, entered_at, dept_code IS NULL, dept_code)).dept_code"
    completed = stays(admissions, dept_code=admission_dept_expr).filter(
        "discharged_at > admitted_at"
    )
    birth_dates = patients.select("patient_id", "birth_date")
    age_expr = "year(admitted_at) - year(birth_date)"
    features = {
        "facility": "string(facility_id)",
        "department": "string(dept_code)",
        "age": f"if({age_expr} BETWEEN 0 AND 120, round({age_expr}, -1) / {_TYPICAL_AGE} - 1, 0)",
    }
    cases = (
        lookup_join(
            completed,
            birth_dates,
            ["patient_id"],
            census=filter_not_null(admissions, "patient_id"),
        )
        .withColumn("actual_days", elapsed("admitted_at", "discharged_at", DAY))
        .select("*", *named(log_days="ln(actual_days)", **features))
    )
    train_df = cases.filter(
        F.col("discharged_at") < timestamp_ntz_literal(period.first)
    )
    scoring_df = cases.filter(period.holds("admitted_at"))
    scored = with_estimate(train_df, scoring_df, list(features), "log_days", "expected")
    return scored.selectExpr(
        *STAY_KEYS, "actual_days", "exp(expected) AS predicted_days"
    )
