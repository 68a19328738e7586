"""Reconcile a replica with its source, fixing updates, deletes, gaps and duplicates that entry time polling misses.

Differences are computed range by range and staged. The number of copies of each mismatched row is then set to match
the source, in one atomic step that rewrites only the affected data: partitions of a versioned table, batches of a
replication target, or database rows with the same entry timestamp.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import SUCCEEDED
from wardbook.functions.periods import TimeLike, run_clock, timestamp_ntz_literal
from wardbook.functions.sql import named
from wardbook.functions.text import validate_table_name
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.key_filter import semi_join, prefilter_by_keys
from wardbook.operators.merge import delete_by_keys
from wardbook.operators.range_digests import RangeComparison, replicate_rows, row_hash
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import ENTRY_TIME_COLUMN
from wardbook.sources.database import DatabaseTable
from wardbook.sources.tables import AppendTable, VersionedTable

JOB_ID = "replica_range_resync"

Destination = VersionedTable | AppendTable | DatabaseTable


@dataclass(frozen=True)
class ResyncResult:
    """Result of one resync. ``differences`` contains each mismatched row with ``source_copies`` and ``held_copies``."""

    rows_added: int
    rows_removed: int
    differences: DataFrame

    def verified(self, destination: Destination) -> DataFrame:
        """Return each mismatched row with its count before the resync (``copies_before``) and now (``copies_after``)."""
        column_names = destination.schema.names
        hash_col = row_hash(destination.schema.names).alias("_row")
        current_df = prefilter_by_keys(
            destination.read().select("*", hash_col),
            self.differences.select(hash_col),
            ["_row"],
        )
        before_df = self.differences.selectExpr(
            *column_names, "held_copies AS _before", "0L AS _after"
        )
        count_exprs = named(copies_before="max(_before)", copies_after="sum(_after)")
        counts_df = (
            before_df.union(current_df.selectExpr(*column_names, "NULL", "1"))
            .groupBy(column_names)
            .agg(*count_exprs)
        )
        return counts_df.filter("copies_before IS NOT NULL")


def resync(
    source: DataFrame,
    destination: Destination,
    warehouse: Warehouse,
    name: str,
    as_of: TimeLike | None = None,
    time_column: str = ENTRY_TIME_COLUMN,
    until: TimeLike | None = None,
) -> ResyncResult:
    """Make ``destination`` match ``source``, including duplicate counts, and audit the run under ``name``.

    If a poller is still writing to the destination, pass its watermark as ``until``. Later rows are then excluded,
    since the poller would otherwise load them again. Rerunning with the same ``as_of`` resumes an interrupted run
    from its staged differences. A database table must have an explicit ``schema``.
    """
    as_of = run_clock(as_of)
    staging_dir = warehouse.staging(JOB_ID, as_of) / validate_table_name(name)
    audit_run = warehouse.audit.run(JOB_ID, as_of)
    with audit_run.task(f"{LOAD_TASK}:{name}"):
        if not staging_dir.exists():
            timestamp_col = F.col(time_column)
            within_watermark = (
                F.lit(True)
                if until is None
                else timestamp_col.isNull()
                | (timestamp_col <= timestamp_ntz_literal(until))
            )
            comparison = RangeComparison(
                source.filter(within_watermark),
                destination.read().filter(within_watermark),
                time_column,
            )
            with staging_dir.draft() as draft:
                comparison.differences().write.parquet(draft.path)
                draft.publish()
        differences = warehouse.spark.read.parquet(staging_dir.path)
        format_excess_expr = (
            "coalesce(sum(greatest({}_copies - {}_copies, 0)), 0)".format
        )
        rows_added, rows_removed = differences.selectExpr(
            format_excess_expr("source", "held"), format_excess_expr("held", "source")
        ).first()
        if (rows_added or rows_removed) and not (staging_dir / "_applied").exists():
            _repair(destination, differences, time_column)
            (staging_dir / "_applied").create()
    audit_run.record(
        [
            (
                f"{LOAD_TASK}:{name} (rows added: {rows_added}, removed: {rows_removed})",
                SUCCEEDED,
                None,
            )
        ]
    )
    return ResyncResult(rows_added, rows_removed, differences)


def _repair(destination: Destination, differences: DataFrame, time_column: str) -> None:
    """Apply the differences. This is idempotent because mismatched rows are replaced rather than appended."""
    column_names = destination.schema.names
    replacement_df = replicate_rows(differences.drop("held_copies"), "source_copies")

    def apply_differences(df: DataFrame) -> DataFrame:
        return delete_by_keys(df, differences, column_names).unionByName(replacement_df)

    if isinstance(destination, VersionedTable):
        destination.rewrite(
            apply_differences,
            (
                destination.partitions_of(differences)
                if destination.partition_by
                else None
            ),
        )
    elif isinstance(destination, AppendTable):
        affected_batches = (
            _find_batches_containing(destination, differences)
            if destination.batches()
            else []
        )
        repaired_df = apply_differences(destination.read(affected_batches)).withColumn(
            "_batch", F.lit(f"resync-{uuid.uuid4().hex[:12]}")
        )
        destination.exchange(
            affected_batches, repaired_df.hint("rebalance"), "_batch", rows_per_file=0
        )
    else:
        # Join on the timestamp's hash: it is collision-free and, unlike the timestamp itself, null-safe.
        timestamps_df = differences.select(time_column).distinct()
        timestamp_hash = F.xxhash64(time_column).alias("_instant")
        affected_df = semi_join(
            destination.read().select("*", timestamp_hash),
            timestamps_df.select(timestamp_hash),
            ["_instant"],
        )
        destination.replace_where(
            timestamps_df, apply_differences(affected_df.drop("_instant"))
        )


def _find_batches_containing(table: AppendTable, rows: DataFrame) -> list[str]:
    hash_col = row_hash(table.schema.names).alias("_row")
    row_batches_df = table.read().select(
        hash_col,
        F.regexp_extract("_metadata.file_path", "=([^/=]+)/[^/]+$", 1).alias("batch"),
    )
    matched_df = semi_join(row_batches_df, rows.select(hash_col), ["_row"])
    return sorted(batch for (batch,) in matched_df.select("batch").distinct().collect())
