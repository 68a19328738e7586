"""Distinct patient counts per service. Distinct counts are not additive, so they are built from mergeable bitmaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import TimeLike, Period, month_start, year_month
from wardbook.functions.sql import named
from wardbook.operators import bitmaps
from wardbook.operators.merge import union_all
from wardbook.plans.cohorts import (
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    counted_visits,
    filter_not_null,
)

# The event-time column of each source table.
CONTACT_TIMES = {
    "visits": "entered_at",
    "visits_archive": "entered_at",
    "admissions": "admitted_at",
    "requisitions": "required_at",
}
LEVELS = {
    "facility_month": FACILITY_MONTH_KEYS,
    "facility": ["facility_id"],
    "month": ["year", "month"],
    "network": [],
}

_PATIENT_COLUMN_BY_SERVICE = {
    "outpatient": "outpatients",
    "inpatient": "inpatients",
    "lab": "lab_patients",
}
_TURNOVER_EXPRESSIONS = {
    "patients": "present",
    "new_patients": "present & ~earlier",
    "retained_patients": "present & previous",
    "returned_patients": "present & earlier & ~previous",
    "lapsed_patients": "previous & ~present",
}


def daily_summaries(
    tables: Mapping[str, DataFrame], period: Period | None = None
) -> DataFrame:
    """Build patient bitmaps per ``facility_id``, ``service`` and ``day``, optionally limited to ``period``.

    A contact is a visit counted in the reports, a valid inpatient record, or any lab request.
    """
    sources = {
        "outpatient": (
            counted_visits(tables["visits"], tables["visits_archive"]),
            CONTACT_TIMES["visits"],
        ),
        "inpatient": (
            tables["admissions"].filter(IS_LIVE),
            CONTACT_TIMES["admissions"],
        ),
        "lab": (tables["requisitions"], CONTACT_TIMES["requisitions"]),
    }
    contacts = union_all(
        filter_not_null(
            df.filter(period.holds(time_col)) if period else df, "facility_id", time_col
        ).selectExpr(
            "facility_id",
            f"'{service}' AS service",
            f"to_date({time_col}) AS day",
            "patient_id",
        )
        for service, (df, time_col) in sources.items()
    )
    return bitmaps.to_bitmaps(contacts, ["facility_id", "service", "day"], "patient_id")


def patients_served(summaries: DataFrame) -> DataFrame:
    """Compute exact distinct patient counts for each service, any service and all services, at each of ``LEVELS``."""
    filters = {
        column: f"service = '{service}'"
        for service, column in _PATIENT_COLUMN_BY_SERVICE.items()
    }
    monthly = bitmaps.merge_bitmaps(
        summaries.select("*", *year_month("day")), FACILITY_MONTH_KEYS, filters
    )
    bitmap_exprs = {name: name for name in filters} | {
        "patients": " | ".join(filters),
        "all_service_patients": " & ".join(filters),
    }
    return bitmaps.rollup_counts(monthly, LEVELS, bitmap_exprs).withColumnRenamed(
        "nulls", "unnumbered_contacts"
    )


def turnover(summaries: DataFrame, as_of: TimeLike) -> DataFrame:
    """Compute exact patient turnover per facility, across all services, for every month completed by ``as_of``.

    A month's patients are new to the facility, retained from the previous calendar month, or returned after a gap.
    Patients seen in the previous month but not the current one count as lapsed, even if the month has no contacts.
    Contacts without a patient ID are excluded.
    """
    months = bitmaps.with_period_history(
        summaries, ["facility_id"], "trunc(day, 'MM')", "date_add(last_day(day), 1)"
    )
    completed = months.filter(F.col("period") < month_start(as_of)).groupBy(
        "facility_id", *year_month("period")
    )
    return completed.agg(
        *named(
            **{
                name: f"sum(bit_count({expr}))"
                for name, expr in _TURNOVER_EXPRESSIONS.items()
            }
        )
    )
