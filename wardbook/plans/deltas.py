"""Incremental updates to a month's statistics from inserted and deleted source rows.

Every row has a signed multiplicity, ``copies``: 1 for an insert and -1 for a delete. An additive count changes by
their sum. A distinct count changes only when a tuple's multiplicity rises from or falls to zero, so it needs the
previous multiplicity. Each tuple belongs to a single admission, and only affected admissions are recomputed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import TimeLike, month_start, previous_month, run_clock
from wardbook.functions.sql import named
from wardbook.operators.key_filter import semi_join
from wardbook.operators.merge import union_all
from wardbook.plans.cohorts import (
    ADMISSION_KEYS,
    STAY_KEYS,
    finished_summaries,
    filter_not_null,
    reportable_visits,
    with_facility_name,
)
from wardbook.plans.inpatient import reported_records
from wardbook.plans.lab import STAGE_COLUMNS
from wardbook.plans.outpatient import IS_NEW, IS_PRESCRIBED, IS_RETURNING
from wardbook.schemas import (
    BIGINT,
    DATE,
    FACILITY_STATS,
    INPATIENT_MEASURES,
    INT,
    LAB_MEASURES,
    OUTPATIENT_MEASURES,
    TEXT,
    columns,
)

# Metric deltas per facility. Row counts per service are included because they determine which measures are null.
FIGURES = columns(facility_id=BIGINT, figure=TEXT, amount=BIGINT)
# Multiplicity deltas per tuple. A tuple is a candidate for the ``admissions`` or ``summaries`` count, or a document.
TUPLES = columns(
    facility_id=BIGINT,
    admission_no=BIGINT,
    patient_id=BIGINT,
    figure=TEXT,
    dept_code=INT,
    day=DATE,
    copies=BIGINT,
)

_DOCUMENT = "document"
_TUPLE = TUPLES.names[:-1]
_VISIT_TESTS = {
    "visit_rows": "true",
    "new_visits": IS_NEW,
    "returning_visits": IS_RETURNING,
    "total_visits": "reg_flag IS NOT NULL",
    "rx_visits": f"reg_flag IS NOT NULL AND {IS_PRESCRIBED}",
}
_LAB_TESTS = {"lab_rows": "true"} | {
    metric: f"{column} IS NOT NULL" for metric, column in STAGE_COLUMNS.items()
}


def _discharges(records: DataFrame, as_of: TimeLike) -> DataFrame:
    return filter_not_null(records, "admission_no").filter(
        previous_month(as_of).holds("discharged_at")
    )


def count_deltas(signed_tables: Mapping[str, DataFrame], as_of: TimeLike) -> DataFrame:
    """Compute ``FIGURES`` deltas for the additive counts from the signed rows of each activity table."""

    def sum_deltas(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
        pairs = ", ".join(
            f"'{metric}', sum(if({predicate}, copies, 0))"
            for metric, predicate in predicates.items()
        )
        stacked = F.expr(f"stack({len(predicates)}, {pairs}) AS (figure, amount)")
        return filter_not_null(df, "facility_id").groupBy("facility_id").agg(stacked)

    visits = reportable_visits(signed_tables["visits"], signed_tables["visits_archive"])
    deltas = [
        sum_deltas(
            visits.filter(
                previous_month(as_of, include_last_day=False).holds("entered_at")
            ),
            _VISIT_TESTS,
        ),
        sum_deltas(
            _discharges(reported_records(signed_tables["admissions"], as_of), as_of),
            {"discharges": "true"},
        ),
        sum_deltas(
            signed_tables["requisitions"].filter(
                previous_month(as_of).holds("required_at")
            ),
            _LAB_TESTS,
        ),
    ]
    return union_all(deltas).filter("amount <> 0")


def tuple_deltas(signed_tables: Mapping[str, DataFrame], as_of: TimeLike) -> DataFrame:
    """Compute net ``TUPLES`` deltas. Updates to columns that no metric depends on produce no rows."""
    records = reported_records(signed_tables["admissions"], as_of)
    admitted = records.filter(previous_month(as_of).holds("admitted_at"))
    discharged = filter_not_null(_discharges(records, as_of), "patient_id")
    documents = filter_not_null(
        finished_summaries(signed_tables["patient_profiles"]), *STAY_KEYS
    )
    tuple_dfs = [
        admitted.selectExpr(
            *ADMISSION_KEYS,
            "bigint(NULL)",
            "'admissions'",
            "dept_code",
            "date(admitted_at)",
            "copies",
        ),
        discharged.selectExpr(
            *STAY_KEYS, "'summaries'", "dept_code", "date(discharged_at)", "copies"
        ),
        documents.selectExpr(
            *STAY_KEYS, f"'{_DOCUMENT}'", "int(NULL)", "date(NULL)", "copies"
        ),
    ]
    return net_tuple_deltas(union_all(df.toDF(*TUPLES.names) for df in tuple_dfs))


def net_tuple_deltas(changes: DataFrame) -> DataFrame:
    """Sum ``TUPLES`` deltas per tuple, dropping those that net to zero."""
    return (
        changes.groupBy(_TUPLE).agg(*named(copies="sum(copies)")).filter("copies <> 0")
    )


def net_metric_deltas(changes: DataFrame) -> DataFrame:
    """Sum ``FIGURES`` deltas per facility and metric, dropping those that net to zero."""
    return (
        changes.groupBy("facility_id", "figure")
        .agg(*named(amount="sum(amount)"))
        .filter("amount <> 0")
    )


def distinct_changes(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute ``FIGURES`` deltas for the distinct counts by applying tuple ``changes`` after all ``earlier`` ones."""
    # Join on a hash of the keys so that records with a null admission number also match.
    key_hash = F.xxhash64(*ADMISSION_KEYS).alias("admission")
    earlier = semi_join(
        earlier.select("*", key_hash), changes.select(key_hash), ["admission"]
    )
    combined = earlier.selectExpr(*TUPLES.names, "copies AS before").union(
        changes.selectExpr(*TUPLES.names, "0")
    )
    tuples = combined.groupBy(_TUPLE).agg(
        *named(before="sum(before) > 0", after="sum(copies) > 0")
    )

    documents = tuples.filter(f"figure = '{_DOCUMENT}'").selectExpr(
        *STAY_KEYS, "struct(before, after) AS document"
    )
    indicator_exprs = {
        state: f"int(bool_or({state} AND (figure = 'admissions' OR document.{state} IS TRUE)))"
        for state in ("before", "after")
    }
    return (
        tuples.filter(f"figure <> '{_DOCUMENT}'")
        .join(documents, STAY_KEYS, "left")
        .groupBy(*ADMISSION_KEYS, "figure", "dept_code", "day")
        .agg(*named(**indicator_exprs))
        .groupBy("facility_id", "figure")
        .agg(*named(amount="sum(after - before)"))
        .filter("amount <> 0")
    )


def statistics_rows(
    metric_deltas: DataFrame, facilities: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Aggregate all metric deltas to date into the rows that ``snapshot.build_daily_snapshot`` would return."""
    metrics = [
        "visit_rows",
        "lab_rows",
        *OUTPATIENT_MEASURES,
        *INPATIENT_MEASURES,
        *LAB_MEASURES,
    ]
    month = month_start(as_of, -1)
    totals = metric_deltas.groupBy("facility_id").agg(
        *named(year=str(month.year), month=str(month.month)),
        *named(**{name: f"sum(if(figure = '{name}', amount, 0))" for name in metrics}),
    )
    non_null_when = dict.fromkeys(
        INPATIENT_MEASURES, f"least({', '.join(INPATIENT_MEASURES)}) > 0"
    )
    non_null_when |= dict.fromkeys(LAB_MEASURES, "lab_rows > 0")
    return (
        with_facility_name(totals.filter("visit_rows > 0"), facilities)
        .withColumns(
            {
                name: F.expr(f"if({predicate}, {name}, NULL)")
                for name, predicate in non_null_when.items()
            }
        )
        .withColumn("snapshot_date", F.lit(run_clock(as_of).date()))
        .select(FACILITY_STATS.names)
    )
