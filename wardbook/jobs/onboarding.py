"""Catalog-driven replication: a full load for each newly listed table, followed by incremental loads."""

from dataclasses import asdict, dataclass
from datetime import datetime

from wardbook.codes import FAILED, SUCCEEDED
from wardbook.functions.periods import TimeLike, run_clock, format_run_label, day_period
from wardbook.jobs.audit import format_error
from wardbook.jobs.replication import (
    Entry,
    to_target_format,
    resolve_catalog_entries,
    read_entered_between,
)
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.outcomes import EXPORT_TASK, LOAD_TASK
from wardbook.session import parallel_map
from wardbook.sources.source import Source
from wardbook.sources.targets import Target

JOB_ID = "replication_onboarding"
INITIAL, INCREMENTAL = "initial", "incremental"

_CHECKPOINT_FILE = "step.json"


@dataclass(frozen=True)
class Copy:
    """Result of one run for one table. ``rows_held`` is the cumulative count of rows this job has loaded."""

    run_at: datetime
    table_name: str
    status: str
    rows_copied: int
    rows_held: int
    error: str | None = None


@dataclass(frozen=True)
class _Checkpoint:
    """The entry time range ``(after, until]`` of one batch. ``after`` is ``None`` for the initial load."""

    after: str | None
    until: str
    rows_before: int = 0


class _CheckpointLog:
    """Write-ahead log of checkpoints for one table and target.

    Each checkpoint is written before its batch is loaded, and batch loads are idempotent. If a run is
    interrupted in between, the next run completes it without gaps or duplicates.
    """

    def __init__(
        self, source: Source, warehouse: Warehouse, target: Target, entry: Entry
    ):
        self.source = source
        self.warehouse = warehouse
        self.target = target
        self.entry = entry
        self.folder = warehouse.checkpoint(JOB_ID) / target.name / entry.table_name

    def last(self) -> _Checkpoint | None:
        names = self.folder.names("[0-9]")
        return (
            _Checkpoint(**(self.folder / names[-1]).read_note(_CHECKPOINT_FILE))
            if names
            else None
        )

    def rows_held(self) -> int:
        checkpoint = self.last()
        return (
            checkpoint.rows_before
            + (self.target.held(self.entry.table_name, self._batch(checkpoint)) or 0)
            if checkpoint
            else 0
        )

    def advance(self, as_of: datetime) -> Copy:
        if "entered_at" not in map(str.lower, self.entry.rows.columns):
            raise ValueError(
                f"{self.entry.table_name} has no column entered_at by which to tell its new rows"
            )
        checkpoint = self.last()
        until = format_run_label(as_of)
        prior_count = self.rows_held()
        if checkpoint is None or checkpoint.until < until:
            checkpoint = (
                _Checkpoint(
                    checkpoint.until,
                    until,
                    checkpoint.rows_before + self._load(checkpoint),
                )
                if checkpoint
                else _Checkpoint(None, until)
            )
            with (self.folder / until).draft() as draft:
                draft.write_note(_CHECKPOINT_FILE, asdict(checkpoint))
                draft.publish()
        total_count = checkpoint.rows_before + self._load(checkpoint)
        if checkpoint.until > until:
            return Copy(
                as_of,
                self.entry.table_name,
                INCREMENTAL,
                total_count - prior_count,
                total_count,
            )
        status = INITIAL if checkpoint.after is None else INCREMENTAL
        return Copy(
            as_of,
            self.entry.table_name,
            status,
            total_count - min(prior_count, checkpoint.rows_before),
            total_count,
        )

    def _load(self, checkpoint: _Checkpoint) -> int:
        if (
            loaded_count := self.target.held(
                self.entry.table_name, self._batch(checkpoint)
            )
        ) is not None:
            return loaded_count
        batch_df = read_entered_between(
            self.source, self.entry.table_name, checkpoint.after, checkpoint.until
        )
        output_df = to_target_format(batch_df, self.entry.column_names)
        self.target.load(self.entry.table_name, self._batch(checkpoint), output_df)
        return self.target.held(self.entry.table_name, self._batch(checkpoint))

    def _batch(self, checkpoint: _Checkpoint) -> str:
        return self.warehouse.batch_name(f"until-{checkpoint.until}")


def follow_catalog(
    source: Source,
    catalog_source: Source,
    warehouse: Warehouse,
    target: Target,
    as_of: TimeLike | None = None,
) -> list[Copy]:
    """Sync every table currently in the catalog to the target up to ``as_of``, and audit each load.

    Tables and their schemas come from the source. A failed table does not block the others, and resumes
    from its last checkpoint on a later run. Reruns are idempotent.
    """
    as_of = run_clock(as_of)
    audit_run = warehouse.audit.run(JOB_ID, as_of)
    with audit_run.task(EXPORT_TASK):
        entries = resolve_catalog_entries(
            source.focused_on(day_period(as_of)), catalog_source=catalog_source
        )
    checkpointed_tables = set((warehouse.checkpoint(JOB_ID) / target.name).names(""))

    def sync_table(entry: Entry) -> Copy:
        checkpoint_log = _CheckpointLog(source, warehouse, target, entry)
        prior_count = 0
        try:
            prior_count = (
                checkpoint_log.rows_held()
                if entry.table_name in checkpointed_tables
                else 0
            )
            if entry.error:
                return Copy(
                    as_of, entry.table_name, FAILED, 0, prior_count, entry.error
                )
            return checkpoint_log.advance(as_of)
        except Exception as error:
            return Copy(
                as_of, entry.table_name, FAILED, 0, prior_count, format_error(error)
            )

    results = parallel_map(source.spark, sync_table, entries)
    task_prefix = f"{LOAD_TASK}_{target.name}"
    audit_run.record(
        [
            (
                f"{task_prefix}:{result.table_name}",
                FAILED if result.error else SUCCEEDED,
                result.error,
            )
            for result in results
        ]
    )
    return results
