"""Reconciliation of the patient master with its append-only replica.

The replica contains stale versions, duplicates, local edits and rounded card numbers. Loads convert
empty strings to nulls, so this module treats the two as equal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.operators.columns import empty_to_null
from wardbook.operators.merge import latest_per_key
from wardbook.operators.ordered import (
    first_after,
    last_before,
    with_running_aggregates,
    sum_before,
)
from wardbook.operators.skew import lookup_join

PATIENT_KEY = "patient_id"


def upsert_replica(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Upsert master rows into the replica, skipping patients with a newer edit in the replica."""
    latest_timestamps = replica.groupBy(PATIENT_KEY).agg(
        *named(newest="max(entered_at)")
    )
    upserts = (
        empty_to_null(master)
        .join(latest_timestamps, PATIENT_KEY, "left")
        .filter("newest IS NULL OR newest <= entered_at")
    )
    retained_rows = lookup_join(
        replica, upserts.select(PATIENT_KEY), [PATIENT_KEY], "left_anti"
    ).distinct()
    return upserts.drop("newest").unionByName(retained_rows)


def reconcile_replica(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each patient's ``verdict`` and the columns where any of their latest replica rows differs from the master."""
    compare_columns = sorted(name for name in master.columns if name != PATIENT_KEY)
    master_rows = empty_to_null(master).selectExpr(
        PATIENT_KEY, f"struct({', '.join(compare_columns)}) AS original"
    )
    # The max of (entered_at, differs) selects the latest replica row, preferring one that differs on ties.
    diff_exprs = ", ".join(
        f"if(max(struct(entered_at, NOT ({name} <=> original.{name}) AS differs)).differs, '{name}', NULL)"
        for name in compare_columns
    )
    replica_summary = (
        lookup_join(empty_to_null(replica), master_rows, [PATIENT_KEY])
        .groupBy(PATIENT_KEY)
        .agg(*named(copies="count(*)", changed=f"array_compact(array({diff_exprs}))"))
    )
    verdict = """CASE WHEN copies IS NULL THEN 'missing' WHEN in_master IS NULL THEN 'extra'
                      WHEN size(changed) = 0 THEN 'equal' ELSE 'different' END"""
    return replica_summary.join(
        master.selectExpr(PATIENT_KEY, "true AS in_master"), PATIENT_KEY, "full"
    ).select(
        PATIENT_KEY,
        *named(
            verdict=verdict,
            replica_rows="coalesce(copies, 0)",
            changed_columns="if(in_master AND copies > 0, changed, array())",
        ),
    )


def compute_control_totals(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Compute master and replica row counts and deposit totals per facility and entry date.

    ``in_sync`` requires identical rows with identical counts on both sides; matching totals are not sufficient.
    """
    row_counts = (
        _both(master, replica)
        .groupBy(*master.columns)
        .agg(*named(originals="count_if(in_master)", copies="count_if(NOT in_master)"))
    )
    return row_counts.groupBy(
        "facility_id", *named(entry_day="to_date(entered_at)")
    ).agg(
        *named(
            source_rows="sum(originals)",
            replica_rows="sum(copies)",
            source_deposit="CAST(coalesce(sum(deposit * originals), 0) AS DECIMAL(22, 2))",
            replica_deposit="CAST(coalesce(sum(deposit * copies), 0) AS DECIMAL(22, 2))",
            in_sync="every(originals = copies)",
        )
    )


def build_version_history(
    master: DataFrame,
    replica: DataFrame,
    tracked_columns: Sequence[str] = ("deposit", "address"),
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` per patient, with no gaps or overlaps between versions.

    Timestamp ties are resolved in favor of the master row, then the greatest ``tracked_columns`` values.
    """
    timestamped_rows = (
        _both(master, replica)
        .filter("entered_at IS NOT NULL")
        .select(PATIENT_KEY, "entered_at", "in_master", *tracked_columns)
    )

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [PATIENT_KEY, "entered_at"], ["in_master", *tracked_columns]
        ).drop("in_master")

    state = f"struct({', '.join(tracked_columns)})"
    with_previous_state = with_running_aggregates(
        timestamped_rows,
        [PATIENT_KEY],
        ["entered_at"],
        {"before": last_before(F.expr(state))},
        deduplicate_by_timestamp,
    )
    changes = with_previous_state.filter(f"NOT (before <=> {state})").drop("before")
    aggregates = {
        "earlier": sum_before(F.lit(1)),
        "valid_to": first_after(F.col("entered_at")),
    }
    return with_running_aggregates(
        changes, [PATIENT_KEY], ["entered_at"], aggregates, census=timestamped_rows
    ).selectExpr(
        PATIENT_KEY,
        "int(earlier + 1) AS version_no",
        *(name for name in master.columns if name in tracked_columns),
        "entered_at AS valid_from",
        "valid_to",
    )


def _both(master: DataFrame, replica: DataFrame) -> DataFrame:
    master_rows = master.selectExpr("*", "true AS in_master")
    replica_rows = replica.selectExpr("*", "false AS in_master")
    return empty_to_null(master_rows.unionByName(replica_rows))
