"""Incremental replication with schema evolution.

Each run compares the source schema with the target schema. Added columns and widened types apply to new batches;
existing batches are not rewritten and are upcast on read. Any other change fails only the affected table, before
any rows are written. Its rows are copied by a later run once the schema is compatible again.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import (
    TimeLike,
    run_clock,
    format_run_label,
    timestamp_ntz_literal,
)
from wardbook.functions.text import validate_table_name
from wardbook.jobs.audit import format_error
from wardbook.jobs.replication import Load, read_entered_between, record_outcomes
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.shapes import changed_fields, check_schema_evolution
from wardbook.session import parallel_map
from wardbook.sources.source import Source
from wardbook.sources.targets import Target

JOB_ID = "replication_schema_evolution"

_CHECKPOINT_FILE = "step.json"


@dataclass(frozen=True)
class EvolutionResult(Load):
    """The result of one run for one table, including the accepted schema ``changes``."""

    changes: Sequence[str] = ()


@dataclass(frozen=True)
class _Checkpoint:
    """A batch's name, its entry-time high-water mark, and the table schema after it is loaded."""

    batch: str
    until: str
    shape: dict


class SchemaEvolutionReplicator:
    """Replicates one table to one target, stamping each row with the run time as ``copied_at``.

    A checkpoint is written before its batch is loaded and is committed only once the target contains that batch.
    This keeps the high-water mark, schema and data consistent if a run is interrupted. If a database table cannot
    accept the new schema, the load fails and the high-water mark does not advance.
    """

    def __init__(self, warehouse: Warehouse, target: Target, table_name: str):
        self.warehouse = warehouse
        self.target = target
        self.table_name = table_name
        self._steps = (
            warehouse.checkpoint(JOB_ID) / target.name / validate_table_name(table_name)
        )

    def shape(self) -> StructType | None:
        """Return the current target schema, or ``None`` before the first batch is loaded."""
        last_checkpoint = self._last_landed()
        return StructType.fromJson(last_checkpoint.shape) if last_checkpoint else None

    def read(self) -> DataFrame:
        """Read all replicated rows with the current schema, null-filling added columns and upcasting widened types."""
        schema = self.shape()
        if schema is None:
            raise LookupError(
                f"{self.target.name} holds nothing of {self.table_name} yet"
            )
        return self.target.read(self.table_name, schema)

    def advance(self, source: Source, as_of: datetime) -> EvolutionResult:
        """Copy rows entered since the last batch, up to ``as_of``. The first batch includes rows with no entry time."""
        last_checkpoint = self._last_landed()
        until = format_run_label(as_of)
        if last_checkpoint and last_checkpoint.until >= until:
            return EvolutionResult(self.table_name, self.target.name, SKIPPED)
        df = read_entered_between(
            source, self.table_name, last_checkpoint and last_checkpoint.until, until
        )
        df = df.select("*", timestamp_ntz_literal(as_of).alias("copied_at"))
        target_schema = (
            StructType.fromJson(last_checkpoint.shape) if last_checkpoint else df.schema
        )
        if changes := check_schema_evolution(target_schema, df.schema):
            self.target.make_room(
                self.table_name, changed_fields(target_schema, df.schema)
            )

        checkpoint_id = f"{len(self._steps.names('[0-9]')) + 1:09d}"
        checkpoint = _Checkpoint(
            self.warehouse.batch_name(f"step-{checkpoint_id}"),
            until,
            df.schema.toNullable().jsonValue(),
        )
        with (self._steps / checkpoint_id).draft() as staging_dir:
            staging_dir.write_note(_CHECKPOINT_FILE, asdict(checkpoint))
            staging_dir.publish()
        self.target.load(self.table_name, checkpoint.batch, df)
        row_count = self.target.held(self.table_name, checkpoint.batch)
        return EvolutionResult(
            self.table_name, self.target.name, SUCCEEDED, row_count, changes=changes
        )

    def _last_landed(self) -> _Checkpoint | None:
        checkpoints = (
            _Checkpoint(**(self._steps / name).read_note(_CHECKPOINT_FILE))
            for name in reversed(self._steps.names("[0-9]"))
        )
        return next(
            (
                checkpoint
                for checkpoint in checkpoints
                if self.target.held(self.table_name, checkpoint.batch) is not None
            ),
            None,
        )


def replicate_evolving(
    source: Source,
    warehouse: Warehouse,
    target: Target,
    tables: Collection[str],
    as_of: TimeLike | None = None,
) -> list[EvolutionResult]:
    """Replicate each table to the target up to ``as_of``, preserving source column names, and audit the outcomes."""
    as_of = run_clock(as_of)

    def replicate_table(name: str) -> EvolutionResult:
        try:
            return SchemaEvolutionReplicator(warehouse, target, name).advance(
                source, as_of
            )
        except Exception as error:
            return EvolutionResult(name, target.name, FAILED, error=format_error(error))

    outcomes = parallel_map(source.spark, replicate_table, tables)
    record_outcomes(warehouse.audit.run(JOB_ID, as_of), outcomes)
    return outcomes
