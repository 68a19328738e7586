"""Continuous replication of tables that cannot be read as a file stream, such as database tables.

Each table has its own stream that polls by entry timestamp, starting from the offset stored in its checkpoint.
Offsets are independent of files, so a source may be rewritten or compacted between polls. Late-arriving rows that
become visible after the offset has passed their timestamp are missed: set ``delay`` to allow for expected lateness,
and use ``resync`` to backfill the rest.
"""

import json
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import (
    HOME_ZONE,
    TimeLike,
    run_clock,
    format_run_label,
    day_period,
)
from wardbook.jobs.audit import format_error
from wardbook.jobs.replication import (
    Entry,
    Load,
    to_target_format,
    resolve_catalog_entries,
    read_entered_between,
    load_to_targets,
    record_outcomes,
)
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.outcomes import EXPORT_TASK
from wardbook.session import parallel_map
from wardbook.sources.source import Source
from wardbook.sources.staging import stage_as_parquet
from wardbook.sources.targets import Target
from wardbook.streaming.entry_ranges import OFFSET_KEY, read_ranges

JOB_ID = "stream_catalog_polling"


def get_poll_batch_name(warehouse: Warehouse, polled_at: TimeLike) -> str:
    """Return the batch name under which targets store a poll's rows."""
    return warehouse.batch_name(f"polled-{format_run_label(polled_at)}")


class TablePoller:
    """Replicates one catalog table to every target, delivering each row exactly once and preserving duplicates.

    Each poll's rows are staged once. If a target fails, the others are still loaded before the stream stops. On
    restart, the poll is replayed from staging and loaded only into the targets that are missing the batch.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        targets: Sequence[Target],
        entry: Entry,
    ):
        self.source = source
        self.warehouse = warehouse
        self.targets = targets
        self.entry = entry
        self.checkpoint = warehouse.checkpoint(JOB_ID) / entry.table_name
        self.last_loads: list[Load] = []

    def position(self) -> datetime | None:
        """Return the latest end time in the checkpoint's offset log, or ``None`` before the first poll."""
        offset_log = self.checkpoint / "offsets"
        latest_id = max(
            (int(name) for name in offset_log.names("[0-9]") if name.isdigit()),
            default=None,
        )
        return (
            None
            if latest_id is None
            else run_clock(
                json.loads(offset_log.read_text(str(latest_id)).splitlines()[-1])[
                    OFFSET_KEY
                ]
            )
        )

    def poll(self, until: TimeLike) -> list[Load]:
        """Resume any interrupted poll, load rows entered up to ``until``, and stop. Failures are returned, not raised."""
        self.last_loads = self._all(SKIPPED)
        try:
            query = self._start(
                timedelta(seconds=0.1),
                until=max(run_clock(until), self.position() or datetime.min),
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        except Exception as error:
            if not any(load.error for load in self.last_loads):
                self.last_loads = self._all(FAILED, format_error(error))
                self._audit(run_clock(until))
        return self.last_loads

    def follow(
        self,
        every: timedelta,
        delay: timedelta = timedelta(0),
        time_zone: str = HOME_ZONE,
    ) -> StreamingQuery:
        """Start a stream that polls at the interval ``every``, reading up to the current time minus ``delay``."""
        return self._start(
            every,
            until=self.position() or datetime.min,
            zone=time_zone,
            delay_seconds=delay.total_seconds(),
        )

    def _start(self, every: timedelta, **options: object) -> StreamingQuery:
        ranges_df = read_ranges(self.source.spark, self.checkpoint.path, **options)
        writer = ranges_df.writeStream.option(
            "checkpointLocation", self.checkpoint.path
        ).foreachBatch(self._deliver)
        return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()

    def _deliver(self, ranges_df: DataFrame, _batch_id: int) -> None:
        ((after, until),), table_name = ranges_df.collect(), self.entry.table_name
        polled_at = run_clock(until)
        staging_dir = self.warehouse.staging(JOB_ID, polled_at) / table_name
        try:
            staged = stage_as_parquet(staging_dir, lambda: self._fetch(after, until))
            batch_name = get_poll_batch_name(self.warehouse, polled_at)
            self.last_loads = (
                self._all(SUCCEEDED)
                if staged is None
                else load_to_targets(staged, table_name, batch_name, self.targets)
            )
        except Exception as error:
            self.last_loads = self._all(FAILED, format_error(error))
        self._audit(polled_at)
        if errors := {
            load.target: load.error for load in self.last_loads if load.error
        }:
            raise RuntimeError(
                f"{table_name} could not be delivered to every target: {errors}"
            )

    def _fetch(self, after: str | None, until: str) -> DataFrame:
        return to_target_format(
            read_entered_between(self.source, self.entry.table_name, after, until),
            self.entry.column_names,
        )

    def _all(self, status: str, error: str | None = None) -> list[Load]:
        return [
            Load(self.entry.table_name, target.name, status, error=error)
            for target in self.targets
        ]

    def _audit(self, polled_at: datetime) -> None:
        _audit(self.warehouse, polled_at, self.entry.table_name, self.last_loads)


class CatalogPollingJob:
    """Runs a poller for each catalog table. See ``resolve_catalog_entries`` for ``tables`` and ``catalog_source``.

    The catalog is read on each start. Invalid entries are audited as failed and do not block other tables.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        targets: Sequence[Target],
        tables: Collection[str] | None = None,
        catalog_source: Source | None = None,
    ):
        self.source = source
        self.warehouse = warehouse
        self.targets = targets
        self.tables = tables
        self.catalog_source = catalog_source

    def poll(self, until: TimeLike | None = None, at_once: int = 2) -> list[Load]:
        """Replicate every table up to ``until`` (default: the current time), then stop.

        Each active stream runs extra Python processes alongside the session, so concurrency is limited to ``at_once``.
        """
        until = run_clock(until)
        pollers, failed_loads = self._pollers(until)
        poll_results = parallel_map(
            self.source.spark, lambda poller: poller.poll(until), pollers, at_once
        )
        return [load for loads in poll_results for load in loads] + failed_loads

    def follow(
        self, every: timedelta, delay: timedelta = timedelta(0)
    ) -> list[StreamingQuery]:
        """Start a stream for each valid catalog entry."""
        return [poller.follow(every, delay) for poller in self._pollers(run_clock())[0]]

    def _pollers(self, run_at: datetime) -> tuple[list[TablePoller], list[Load]]:
        with self.warehouse.audit.run(JOB_ID, run_at).task(EXPORT_TASK):
            entries = resolve_catalog_entries(
                self.source.focused_on(day_period(run_at)),
                self.tables,
                self.catalog_source,
            )
        failed_loads = [
            Load(entry.table_name, target.name, FAILED, error=entry.error)
            for entry in entries
            for target in self.targets
            if entry.error
        ]
        _audit(self.warehouse, run_at, "-catalog", failed_loads)
        valid_entries = [entry for entry in entries if not entry.error]
        return [
            TablePoller(self.source, self.warehouse, self.targets, entry)
            for entry in valid_entries
        ], failed_loads


def _audit(
    warehouse: Warehouse, polled_at: datetime, writer_id: str, loads: Sequence[Load]
) -> None:
    """Record load outcomes in a separate audit log series per writer, since streams write concurrently."""
    record_outcomes(
        warehouse.audit.run(
            JOB_ID, polled_at, f"{format_run_label(polled_at)}-{writer_id}"
        ),
        loads,
    )
