"""Incremental replication based on a high-water mark.

A fixed lookback window misses rows that arrive late or during an outage. This job tracks when rows
became visible and resumes exactly where the previous run ended.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.codes import SUCCEEDED
from wardbook.functions.periods import (
    TimeLike,
    run_clock,
    format_run_label,
    timestamp_ntz_literal,
)
from wardbook.functions.text import validate_identifier
from wardbook.jobs.replication import Load, to_target_format, load_batch, record_loads
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import TIME, extend_schema
from wardbook.sources.tables import AppendTable
from wardbook.sources.targets import Target

JOB_ID = "replication_catch_up"


class CatchUpReplicator:
    """Replicates one table incrementally, stamping each row with the run time as ``copied_at``.

    Each batch is named after its run time, and the latest name is the high-water mark. A single
    rename therefore commits the rows and the high-water mark atomically.
    """

    def __init__(self, warehouse: Warehouse, table_name: str, schema: StructType):
        self.table_name = validate_identifier(table_name)
        self.destination = AppendTable(
            warehouse.folder / "catch_up" / table_name,
            extend_schema(schema, copied_at=TIME),
        )
        self._audit = warehouse.audit
        self._sent_as = warehouse.batch_name

    def position(self) -> datetime | None:
        """Return the high-water mark up to which all visible rows are copied, or ``None`` before the first run."""
        return max(map(run_clock, self.destination.batches()), default=None)

    def run(self, source_df: DataFrame, as_of: TimeLike | None = None) -> None:
        """Copy the source rows that became visible after the high-water mark and at or before ``as_of``."""
        as_of = run_clock(as_of)
        task_id = f"{LOAD_TASK}:{self.table_name}"
        audited_run = self._audit.run(JOB_ID, as_of)
        with audited_run.task(task_id):
            watermark = self.position()
            if watermark is None or watermark < as_of:
                new_df = source_df.filter(
                    _became_visible_between(source_df, watermark, as_of)
                )
                self.destination.append(
                    new_df.withColumn("copied_at", timestamp_ntz_literal(as_of)),
                    format_run_label(as_of),
                )
        audited_run.record([(task_id, SUCCEEDED, None)])

    def forward(
        self, target: Target, column_names: Sequence[str] | None = None
    ) -> list[Load]:
        """Load pending batches into a target, oldest first. Stops at the first failure; the next call resumes there."""
        newest_first = reversed(self.destination.batches())
        pending = takewhile(
            lambda batch: target.held(self.table_name, self._sent_as(batch)) is None,
            newest_first,
        )
        loads = []
        for batch in sorted(pending):
            batch_df = to_target_format(
                self.destination.read([batch]).drop("copied_at"), column_names
            )
            loads.append(
                load_batch(target, self.table_name, self._sent_as(batch), batch_df)
            )
            record_loads(self._audit.run(JOB_ID, run_clock(batch)), loads[-1:])
            if loads[-1].error:
                break
        return loads


def _became_visible_between(
    df: DataFrame, after: datetime | None, until: datetime
) -> Column:
    """Build a predicate for rows whose ``received_at``, falling back to ``entered_at``, is in ``(after, until]``.

    Rows with neither timestamp match only when ``after`` is ``None``. Each column is compared separately
    because a predicate on ``coalesce`` would not be pushed down to the scan.
    """
    is_visible = F.lit(after is None)
    for name in ("entered_at", "received_at"):
        if name in df.columns:
            timestamp = F.col(name)
            in_range = timestamp <= timestamp_ntz_literal(until)
            if after is not None:
                in_range &= timestamp > timestamp_ntz_literal(after)
            is_visible = in_range | (timestamp.isNull() & is_visible)
    return is_visible
