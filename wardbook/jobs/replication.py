"""Catalog-driven replication of source tables to multiple targets.

Each table's changes are staged once and every target is loaded from staging, so all targets get the same rows
and a retry never rereads the source. Tables and targets succeed or fail independently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import (
    TimeLike,
    Period,
    run_clock,
    format_run_label,
    timestamp_ntz_literal,
)
from wardbook.functions.text import validate_table_name
from wardbook.jobs.audit import AuditedRun, format_error
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.columns import empty_to_null, rename_by_position
from wardbook.plans import catalog
from wardbook.plans.outcomes import EXPORT_TASK, LOAD_TASK
from wardbook.schemas import ENTRY_TIME_COLUMN
from wardbook.session import parallel_map
from wardbook.sources.local import collect_if_small
from wardbook.sources.source import Source
from wardbook.sources.staging import StagingFunction, stage_as_parquet
from wardbook.sources.targets import Target

log = logging.getLogger(__name__)

JOB_ID = "catalog_replication"
INITIAL_BATCH = "initial"

# The catalog is configuration and each entry launches its own jobs, so exceeding this indicates a misconfiguration.
MAX_CATALOG_TABLES = 100_000


@dataclass(frozen=True)
class Load:
    """Result of loading one table into one target. ``rows_held`` is the batch's row count in the target."""

    table_name: str
    target: str
    status: str
    rows_held: int = 0
    error: str | None = None

    @property
    def rows_written(self) -> int:
        return self.rows_held if self.status == SUCCEEDED else 0


@dataclass(frozen=True)
class Entry:
    """A catalog table with its data and target column names, or the error that prevents its replication."""

    table_name: str
    rows: DataFrame | None = None
    column_names: Sequence[str] | None = None
    error: str | None = None


class ChangeWindow:
    """The lookback window of one run and the changes staged for it."""

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: TimeLike | None = None,
        lookback: timedelta = catalog.LOOKBACK,
        staging: StagingFunction = stage_as_parquet,
    ):
        self.as_of: datetime = run_clock(as_of)
        self.lookback = lookback
        self.staging = staging
        self.days = Period((self.as_of - lookback).date(), self.as_of.date())
        start_label = format_run_label(self.as_of - lookback)
        self.batch = warehouse.batch_name(
            f"{start_label}-{format_run_label(self.as_of)}"
        )
        self.folder = warehouse.staging(JOB_ID, self.as_of) / f"since-{start_label}"
        self.audited = warehouse.audit.run(JOB_ID, self.as_of, self.batch)

    def stage(
        self, table_name: str, read_table: Callable[[], DataFrame]
    ) -> DataFrame | None:
        """Return the table's staged changes, or ``None`` if empty. Calls ``read_table`` only if not yet staged."""
        staging_dir = self.folder / validate_table_name(table_name)
        return self.staging(
            staging_dir,
            lambda: catalog.recent_rows(read_table(), self.as_of, self.lookback),
        )


def replicate(
    source: Source,
    warehouse: Warehouse,
    targets: Sequence[Target],
    as_of: TimeLike | None = None,
    lookback: timedelta = catalog.LOOKBACK,
    tables: Collection[str] | None = None,
    catalog_source: Source | None = None,
    staging: StagingFunction = stage_as_parquet,
) -> list[Load]:
    """Replicate the recent rows of every catalog table to every target, and audit the loads.

    See ``resolve_catalog_entries`` for ``tables`` and ``catalog_source``. A load is skipped if the table has no
    recent rows, or if an earlier attempt already loaded them. Retries must use the same ``staging`` function.
    """
    window = ChangeWindow(warehouse, as_of, lookback, staging)
    with window.audited.task(EXPORT_TASK):
        entries = resolve_catalog_entries(
            source.focused_on(window.days), tables, catalog_source
        )

    def replicate_entry(entry: Entry) -> list[Load]:
        if entry.error:
            return _build_failed_loads(entry.table_name, targets, entry.error)
        return _replicate_slice(
            window, entry.table_name, lambda: entry.rows, entry.column_names, targets
        )

    loads = [
        load
        for table_loads in parallel_map(source.spark, replicate_entry, entries)
        for load in table_loads
    ]
    record_loads(window.audited, loads)
    return loads


def replicate_table(
    source: Source,
    warehouse: Warehouse,
    targets: Sequence[Target],
    table_name: str,
    as_of: TimeLike | None = None,
    lookback: timedelta = catalog.LOOKBACK,
    column_names: Sequence[str] | None = None,
) -> list[Load]:
    """Replicate the recent rows of one table, bypassing the catalog, e.g. after a target outage."""
    window = ChangeWindow(warehouse, as_of, lookback)
    source = source.focused_on(window.days)
    loads = _replicate_slice(
        window, table_name, lambda: source.stored(table_name), column_names, targets
    )
    record_loads(window.audited, loads)
    return loads


def extract_changes(
    source: Source,
    warehouse: Warehouse,
    as_of: TimeLike | None = None,
    lookback: timedelta = catalog.LOOKBACK,
    tables: Collection[str] | None = None,
    catalog_source: Source | None = None,
) -> dict[str, DataFrame]:
    """Stage the recent rows of every listed table without loading them, and return the non-empty extracts."""
    window = ChangeWindow(warehouse, as_of, lookback)
    source = source.focused_on(window.days)
    with window.audited.task(EXPORT_TASK):
        catalog_df = (catalog_source or source).table("sync_catalog")
        table_names = (
            _get_valid_table_names(catalog_df, source)
            if tables is None
            else catalog.filter_listed_tables(catalog_df, tables)
        )
        staged_dfs = parallel_map(
            source.spark,
            lambda name: window.stage(name, lambda: source.stored(name)),
            table_names,
        )
    return {
        name: df
        for name, df in zip(table_names, staged_dfs, strict=True)
        if df is not None
    }


def load_history(
    entries: Sequence[Entry],
    warehouse: Warehouse,
    target: Target,
    as_of: TimeLike | None = None,
) -> list[Load]:
    """Backfill a new target with all rows of the tables in ``entries``, skipping tables already loaded."""
    batch = warehouse.batch_name(INITIAL_BATCH)

    def load_entry(entry: Entry) -> Load:
        if entry.error:
            return Load(entry.table_name, target.name, FAILED, error=entry.error)
        return load_batch(
            target,
            entry.table_name,
            batch,
            to_target_format(entry.rows, entry.column_names),
        )

    loads = parallel_map(warehouse.spark, load_entry, entries)
    record_loads(
        warehouse.audit.run("mapped_initial_load", run_clock(as_of), INITIAL_BATCH),
        loads,
    )
    return loads


def resolve_catalog_entries(
    source: Source,
    tables: Collection[str] | None = None,
    catalog_source: Source | None = None,
) -> list[Entry]:
    """Return the catalog's entries, validated against the actual columns of the source tables.

    Every listed table is looked up in the source, unless ``tables`` provides an allowlist. The catalog is read
    from ``catalog_source`` if given, and otherwise from ``source``. A multi-schema source requires
    ``catalog_source``, and every table name in its catalog must be schema-qualified.
    """
    catalog_df = (catalog_source or source).table("sync_catalog")

    def open_table(name: str) -> Entry:
        try:
            return Entry(name, source.stored(name))
        except Exception as error:
            return Entry(name, error=format_error(error))

    table_names = (
        _get_valid_table_names(catalog_df, source) if tables is None else tables
    )
    source_entries = {
        entry.table_name: entry
        for entry in parallel_map(source.spark, open_table, table_names)
    }
    column_counts = {
        name: len(entry.rows.columns)
        for name, entry in source_entries.items()
        if not entry.error
    }
    validation_results = _fetch_catalog(
        catalog.validate(catalog_df, column_counts, qualified=source.has_schemas)
    )

    entries = []
    for name, _, status, column_names in sorted(validation_results):
        if status == catalog.USABLE:
            entries.append(Entry(name, source_entries[name].rows, column_names))
        elif name in source_entries and source_entries[name].error:
            entries.append(source_entries[name])
        else:
            entries.append(
                Entry(name, error=f"the catalog entry cannot be used: {status}")
            )
    return entries


def _get_valid_table_names(catalog_df: DataFrame, source: Source) -> list[str]:
    """Return the catalog's table names that are safe to look up in the source."""
    valid_df = catalog.listed_tables(catalog_df).filter(
        catalog.has_safe_name(source.has_schemas)
    )
    return sorted(name for (name,) in _fetch_catalog(valid_df))


def _fetch_catalog(tables_df: DataFrame) -> list[Row]:
    rows = collect_if_small(tables_df, MAX_CATALOG_TABLES)
    if rows is None:
        raise ValueError(f"the catalog lists more than {MAX_CATALOG_TABLES} tables")
    return rows


def read_entered_between(
    source: Source, table_name: str, after: TimeLike | None, until: TimeLike
) -> DataFrame:
    """Read rows with an entry time in ``(after, until]``. Null entry times are included if ``after`` is ``None``."""
    entered_at = F.col(ENTRY_TIME_COLUMN)
    if after is None:
        return source.stored(table_name).filter(
            entered_at.isNull() | (entered_at <= timestamp_ntz_literal(until))
        )
    source = source.focused_on(Period(run_clock(after).date(), run_clock(until).date()))
    return source.stored(table_name).filter(
        (entered_at > timestamp_ntz_literal(after))
        & (entered_at <= timestamp_ntz_literal(until))
    )


def to_target_format(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Convert empty strings to null and rename columns by position."""
    return rename_by_position(empty_to_null(df), column_names or df.columns)


def load_to_targets(
    df: DataFrame, table_name: str, batch: str, targets: Sequence[Target]
) -> list[Load]:
    """Load one batch into all targets in parallel. A failed target does not block the others."""
    return parallel_map(
        df.sparkSession,
        lambda target: load_batch(target, table_name, batch, df),
        targets,
    )


def load_batch(target: Target, table_name: str, batch: str, df: DataFrame) -> Load:
    """Load one batch into a target unless it is already loaded. Errors are returned in the result, not raised."""
    try:
        loaded_count = target.held(table_name, batch)
        if loaded_count is not None:
            return Load(table_name, target.name, SKIPPED, loaded_count)
        target.load(table_name, batch, df)
        return Load(table_name, target.name, SUCCEEDED, target.held(table_name, batch))
    except Exception as error:
        log.warning("%s could not be loaded into %s", table_name, target.name)
        return Load(table_name, target.name, FAILED, error=format_error(error))


def record_loads(audit_run: AuditedRun, loads: Sequence[Load]) -> None:
    """Audit loads. A load completed by an earlier attempt is recorded as succeeded, in case it was never logged."""
    audit_run.record(
        [
            (
                f"{LOAD_TASK}_{load.target}:{load.table_name}",
                SUCCEEDED if load.rows_held else load.status,
                load.error,
            )
            for load in loads
        ]
    )


def record_outcomes(audit_run: AuditedRun, loads: Sequence[Load]) -> None:
    """Audit loads, recording each as succeeded unless it has an error, even if there were no rows to copy."""
    tasks = [
        (f"{LOAD_TASK}_{load.target}:{load.table_name}", load.error) for load in loads
    ]
    audit_run.record(
        [(task_id, FAILED if error else SUCCEEDED, error) for task_id, error in tasks]
    )


def _replicate_slice(
    window: ChangeWindow,
    table_name: str,
    read_table: Callable[[], DataFrame],
    column_names: Sequence[str] | None,
    targets: Sequence[Target],
) -> list[Load]:
    try:
        staged_df = window.stage(table_name, read_table)
        if staged_df is None:
            return [Load(table_name, target.name, SKIPPED) for target in targets]
        output_df = to_target_format(staged_df, column_names)
    except Exception as error:
        log.warning("%s could not be staged", table_name)
        return _build_failed_loads(table_name, targets, format_error(error))
    return load_to_targets(output_df, table_name, window.batch, targets)


def _build_failed_loads(
    table_name: str, targets: Sequence[Target], error: str
) -> list[Load]:
    return [Load(table_name, target.name, FAILED, error=error) for target in targets]
