"""Incrementally maintain a month's statistics from batches of changed rows, without rereading the sources.

Each batch goes through three idempotent steps, each committed by a single rename and skipped if already complete:

1. Stage: reduce the rows to net count and tuple deltas, and store them.
2. Commit (``_settle``): compute the deltas of all metrics against the previously committed batches.
3. Publish: write the statistics rows from the sum of the committed metric deltas.

Stored state is immutable, so the cost of a batch is proportional to its changes. Tuples are sharded by admission
number range and sorted by a finer-grained page key within each shard. A commit reads only the shards that the batch
has rows in, and filters that scan to the affected pages.

A batch every ten minutes would leave thousands of folders for later batches to read. Small folders are therefore
periodically compacted into a merged folder that supersedes them, dropping deltas that cancel out.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import SUCCEEDED
from wardbook.functions.periods import TimeLike, month_start, previous_month, run_clock
from wardbook.functions.sql import named
from wardbook.jobs.snapshots import replace_snapshots, read_report_inputs
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import union_all
from wardbook.plans import deltas
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import (
    ACTIVITY_TABLES,
    INT,
    SOURCE_TABLES,
    extend_schema,
    require_columns,
)
from wardbook.session import run_concurrently
from wardbook.sources.folders import Folder
from wardbook.sources.local import collect_if_small, from_rows
from wardbook.sources.merges import MergeSnapshot, select_folders_to_compact
from wardbook.sources.source import Source
from wardbook.sources.tables import AppendTable

JOB_ID = "statistics_change_upkeep"
FIRST_BATCH = "start"

_STATE_DIR = "upkeep"
_BATCH_PREFIX = "batch="
# Admission numbers increase over time, so recent changes cluster in a few ranges of 4,096 and touch few shards.
_SHARD_EXPR = "coalesce(pmod(admission_no >> 12, 64), 0)"
_PAGE_EXPR = "hash(facility_id, admission_no >> 8)"
# If a batch touches more pages than this, skip the page filter and scan its shards in full.
_MAX_PAGES = 20_000
_STORED_SCHEMA = extend_schema(deltas.TUPLES, page=INT)


@dataclass(frozen=True)
class Change:
    """A batch's changes to one table. A correction or cancellation removes the old row and adds the new one.

    Both DataFrames contain full rows, repeated once per removal or addition.
    """

    removed: DataFrame | None = None
    added: DataFrame | None = None


class StatisticsUpkeep:
    """Statistics for the month before ``as_of``, written under that snapshot date. Batches are applied one at a time.

    Small batches are compacted whenever the committed batches span more than ``max_folders`` folders.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        facilities: DataFrame,
        as_of: TimeLike | None = None,
        max_folders: int = 16,
    ):
        self.warehouse = warehouse
        self.facilities = facilities
        self.as_of = run_clock(as_of)
        self.max_folders = max_folders
        self._month = str(month_start(self.as_of, -1))
        self.folder = warehouse.folder / _STATE_DIR / self._month
        self.figures = AppendTable(self.folder / "figures", deltas.FIGURES)

    def start(self, source: Source) -> None:
        """Load the current source tables as the initial batch. They are not read again for this month."""
        tables = read_report_inputs(source, previous_month(self.as_of))
        self.apply(
            FIRST_BATCH, {name: Change(added=tables[name]) for name in ACTIVITY_TABLES}
        )

    def apply(self, batch_id: str, changes: Mapping[str, Change]) -> None:
        """Apply a batch to the statistics and complete any batches left pending by an interrupted run.

        A batch whose ID has already been seen is not read again. Only existing rows may be removed.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id) or not changes.keys() <= set(
            ACTIVITY_TABLES
        ):
            raise ValueError(
                f"a batch needs a plain name, and can change only {ACTIVITY_TABLES}"
            )
        audit_run = self.warehouse.audit.run(
            JOB_ID, self.as_of, f"{self._month}-{batch_id}"
        )
        with audit_run.task(LOAD_TASK):
            if not self._home(batch_id).exists():
                self._store(
                    batch_id,
                    {
                        name: self._signed(name, changes.get(name, Change()))
                        for name in ACTIVITY_TABLES
                    },
                )
            staged_ids = {
                name.removeprefix(_BATCH_PREFIX)
                for name in self.folder.names(_BATCH_PREFIX)
            }
            for pending_id in sorted(staged_ids - set(self.figures.batches())):
                self._settle(pending_id)
            self._publish()
            self._merge()
        audit_run.record([(f"{LOAD_TASK}:{batch_id}", SUCCEEDED, None)])

    def _signed(self, table_name: str, change_set: Change) -> DataFrame:
        schema, signed_dfs = SOURCE_TABLES[table_name], []
        for sign, df in ((-1, change_set.removed), (1, change_set.added)):
            df = from_rows(self.folder.spark, [], schema) if df is None else df
            require_columns(table_name, df.schema, schema)
            signed_dfs.append(df.select(*schema.names, F.lit(sign).alias("copies")))
        return union_all(signed_dfs)

    def _store(self, batch_id: str, signed_tables: Mapping[str, DataFrame]) -> None:
        with self._home(batch_id).draft() as staging_dir:
            run_concurrently(
                self.folder.spark,
                lambda: _write_tuples(
                    deltas.tuple_deltas(signed_tables, self.as_of), staging_dir
                ),
                lambda: deltas.count_deltas(signed_tables, self.as_of).write.parquet(
                    (staging_dir / "counts").path
                ),
            )
            staging_dir.publish()

    def _settle(self, batch_id: str) -> None:
        metrics_df = self.folder.spark.read.schema(deltas.FIGURES).parquet(
            (self._home(batch_id) / "counts").path
        )
        if shards := self._shards(_BATCH_PREFIX + batch_id):
            committed_df = self._tuples(
                self._settled(MergeSnapshot(self.folder)), shards
            )
            changes_df = self._tuples([_BATCH_PREFIX + batch_id], shards)
            if pages := collect_if_small(
                changes_df.select("page").distinct(), _MAX_PAGES
            ):
                committed_df = committed_df.filter(
                    f"page IN ({', '.join(str(row.page) for row in pages)})"
                )
            metrics_df = metrics_df.union(
                deltas.distinct_changes(committed_df, changes_df)
            )
        self.figures.append(metrics_df, batch_id)

    def _publish(self) -> None:
        """Write the daily snapshot, unless these batches were already published for this date or a later one."""
        snapshot_date = self.as_of.date()
        watermark_key = f"{JOB_ID} {self._month}"
        watermarks = {watermark_key: [len(self.figures.batches()), str(snapshot_date)]}
        if watermarks[
            watermark_key
        ] > self.warehouse.statistics.table.current().marks.get(watermark_key, []):
            metrics_df = self._figures(self._settled(MergeSnapshot(self.folder)))
            snapshot_df = deltas.statistics_rows(
                metrics_df, self.facilities, self.as_of
            )
            replace_snapshots(
                self.warehouse,
                snapshot_df,
                lambda day: day == snapshot_date,
                marks=watermarks,
            )

    def _merge(self) -> None:
        """Compact small committed batches if the folder count exceeds ``max_folders``."""
        merge_snapshot = MergeSnapshot(self.folder)
        dir_names = self._settled(merge_snapshot)
        if len(dir_names) <= self.max_folders:
            return
        if small_dirs := select_folders_to_compact(
            {name: (self.folder / name).size() for name in dir_names}
        ):
            tuples_df = self._tuples(
                small_dirs, set().union(*map(self._shards, small_dirs))
            )
            metrics_df = self._figures(small_dirs)
            with merge_snapshot.replacing(small_dirs) as compacted_dir:
                run_concurrently(
                    self.folder.spark,
                    lambda: _write_tuples(
                        deltas.net_tuple_deltas(tuples_df), compacted_dir
                    ),
                    lambda: deltas.net_metric_deltas(metrics_df).write.parquet(
                        (compacted_dir / "figures").path
                    ),
                )

    def _settled(self, merge_snapshot: MergeSnapshot) -> list[str]:
        """Return the names of the folders that together contain each committed batch exactly once."""
        dir_names = merge_snapshot.names + [
            _BATCH_PREFIX + batch_id for batch_id in self.figures.batches()
        ]
        return [name for name in dir_names if name not in merge_snapshot.replaced]

    def _figures(self, dir_names: list[str]) -> DataFrame:
        """Read the committed metric deltas for the given batch and compacted folders."""
        df = self.figures.read(
            [
                name.removeprefix(_BATCH_PREFIX)
                for name in dir_names
                if name.startswith(_BATCH_PREFIX)
            ]
        )
        compacted_paths = [
            (self.folder / name / "figures").path
            for name in dir_names
            if not name.startswith(_BATCH_PREFIX)
        ]
        return (
            df.union(
                self.folder.spark.read.schema(deltas.FIGURES).parquet(*compacted_paths)
            )
            if compacted_paths
            else df
        )

    def _tuples(self, dir_names: list[str], shards: set[str]) -> DataFrame:
        """Read the tuple deltas in ``shards`` from the given batch and compacted folders."""
        spark, root = self.folder.spark, self.folder
        paths = [
            (root / name / "tuples" / shard).path
            for name in dir_names
            for shard in self._shards(name) & shards
        ]
        return (
            spark.read.schema(_STORED_SCHEMA).parquet(*paths)
            if paths
            else from_rows(spark, [], _STORED_SCHEMA)
        )

    def _shards(self, dir_name: str) -> set[str]:
        return set((self.folder / dir_name / "tuples").names("shard="))

    def _home(self, batch_id: str) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"


def superseded(warehouse: Warehouse) -> list[str]:
    """Return the paths of deltas superseded by compaction, for a retention policy to expire."""
    state_dir = warehouse.folder / _STATE_DIR
    folders = [
        state_dir / month / name
        for month in state_dir.names("[0-9]")
        for name in sorted(MergeSnapshot(state_dir / month).replaced)
    ]
    return [
        (folder / name).path for folder in folders for name in folder.names("[a-z]")
    ]


def _write_tuples(tuples_df: DataFrame, output_dir: Folder) -> None:
    sharded_df = tuples_df.select("*", *named(page=_PAGE_EXPR, shard=_SHARD_EXPR)).hint(
        "rebalance", "shard"
    )
    sharded_df.sortWithinPartitions("shard", "page").write.partitionBy("shard").parquet(
        (output_dir / "tuples").path
    )
