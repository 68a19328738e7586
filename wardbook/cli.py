"""Command-line interface for running a job against a site's warehouse or evaluating a named query.

A location (PLACE) is a folder, or ``db:NAME`` for the database configured by the Spark settings
``spark.wardbook.connection.NAME.*``. A source may also be a ``*.json`` config file that defines
site-specific names, schemas or folder layouts. The exit status is 1 if any job or load failed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardbook.codes import FAILED
from wardbook.functions.periods import MINUTE, Period, month_start, run_clock
from wardbook.jobs import (
    compaction,
    evolution,
    landing,
    maintenance,
    monthly,
    onboarding,
    pseudonyms,
    replication,
    reporting_store,
    resync,
    sites,
    snapshots,
    upkeep,
)
from wardbook.jobs.audit import AuditLog
from wardbook.jobs.catch_up import CatchUpReplicator
from wardbook.jobs.contacts import ContactSummaries
from wardbook.jobs.intake import AdmissionIngestion, DocumentIngestion
from wardbook.jobs.nightly import JobResult, run_nightly
from wardbook.jobs.purge import PatientPurge
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.catalog import LOOKBACK
from wardbook.queries import get_named_queries
from wardbook.schemas import ACTIVITY_TABLES, ENTRY_TIME_COLUMN
from wardbook.session import build_session, build_local_session
from wardbook.sources.configured import resolve_database, build_source_from_config
from wardbook.sources.database import DatabaseTable
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import cleanup_scratch
from wardbook.sources.source import ParquetSource, Source
from wardbook.sources.staging import stage_as_csv, stage_as_parquet
from wardbook.sources.statistics import DatabaseStatisticsStore, Statistics
from wardbook.sources.targets import DatabaseTarget, FolderTarget, Target
from wardbook.streaming import feeds, indicators, stays
from wardbook.streaming.polling import CatalogPollingJob

LOADS = {
    "outpatient": monthly.OUTPATIENT_LOAD,
    "inpatient": monthly.INPATIENT_LOAD,
    "lab": monthly.LAB_LOAD,
}

STREAMS = {
    "outpatient": indicators.OutpatientIndicators,
    "lab": indicators.LabIndicators,
    "admissions": indicators.DailyAdmissions,
    "occupancy": stays.Occupancy,
    "summaries": stays.SummaryMatching,
    "changes": feeds.ChangeMonitor,
    "documents": feeds.StagedIngest,
    "audit": feeds.AuditRouting,
}

LAYOUTS = {
    "reports": landing.REPORT_LAYOUTS,
    "replication": landing.REPLICATION_LAYOUTS,
}
STAGING_WRITERS = {"parquet": stage_as_parquet, "csv": stage_as_csv}

Outcomes = Sequence[JobResult | replication.Load | onboarding.Copy | sites.SiteLoad]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator and value):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _days(text: str) -> Period:
    first, _, last = text.partition("..")
    return Period(run_clock(first).date(), run_clock(last or first).date())


OPTIONS = {
    "--source": {
        "required": True,
        "metavar": "PLACE",
        "help": "where the source tables are",
    },
    "--split": {
        "action": "append",
        "type": _pair,
        "metavar": "TABLE=COLUMN",
        "help": "read a database table in parallel ranges of this column (default: its first number)",
    },
    "--warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where jobs keep tables and progress",
    },
    "--audit": {
        "metavar": "PLACE",
        "help": "where the audit logs are (default: the warehouse)",
    },
    "--replication-audit": {
        "metavar": "PLACE",
        "help": "where replication is audited (default: with the reports)",
    },
    "--catalog": {
        "metavar": "PLACE",
        "help": "where sync_catalog is (default: the source)",
    },
    "--statistics": {
        "metavar": "db:NAME",
        "help": "the database that holds facility_stats (default: the warehouse)",
    },
    "--target": {
        "action": "append",
        "type": _pair,
        "metavar": "NAME=PLACE",
        "help": "a destination (default: two folders in the warehouse)",
    },
    "--as-of": {
        "type": run_clock,
        "metavar": "TIME",
        "help": "the run time, in ISO format",
    },
    "--facility": {
        "action": "append",
        "type": int,
        "metavar": "ID",
        "help": "only this facility (default: all)",
    },
    "--include-last-day": {
        "action": "store_true",
        "help": "count the month's last day in all reports",
    },
    "--lookback": {
        "type": _minutes,
        "default": LOOKBACK,
        "metavar": "MINUTES",
        "help": "default: 10",
    },
    "--retry-delay": {
        "type": _minutes,
        "default": MINUTE,
        "metavar": "MINUTES",
        "help": "default: 1",
    },
    "--tables": {
        "nargs": "+",
        "help": "the tables that the catalog may ask for (default: any)",
    },
    "--time-column": {
        "default": "entered_at",
        "metavar": "COLUMN",
        "help": "the target's name for the time of entry",
    },
    "--file-mb": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
        "help": "the wanted size of a file",
    },
    "--first-month": {
        "type": run_clock,
        "metavar": "DATE",
        "help": "a day of the first month (default: earliest)",
    },
    "--last-month": {
        "type": run_clock,
        "metavar": "DATE",
        "help": "a day of the last month (default: last month)",
    },
    "--every": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "keep running (default: stop when caught up)",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "a new folder for the result as Parquet (default: show some rows)",
    },
    "--staging": {
        "choices": STAGING_WRITERS,
        "default": "parquet",
        "help": "the format in which slices are staged",
    },
    "--into": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder of the landed source",
    },
    "--sites": {
        "required": True,
        "type": Path,
        "metavar": "FILE",
        "help": "JSON that describes each site's source",
    },
    "--days": {"type": _days, "metavar": "FIRST[..LAST]", "help": "only these days"},
    "--buckets": {
        "type": int,
        "help": "how many a new store has (default: as many as a shuffle has parts)",
    },
    "--removed": {"metavar": "FOLDER", "help": "the removed rows, as <table>.parquet"},
    "--added": {"metavar": "FOLDER", "help": "the added rows, as <table>.parquet"},
    "--until": {
        "type": run_clock,
        "metavar": "TIME",
        "help": "leave rows entered later to the job that copies them",
    },
    "--delay": {
        "type": _minutes,
        "default": timedelta(0),
        "metavar": "MINUTES",
        "help": "how long rows take to show",
    },
    "--add-columns": {
        "action": "store_true",
        "help": "give database targets the columns that their sources gain",
    },
    "--secret-file": {
        "required": True,
        "type": Path,
        "metavar": "FILE",
        "help": "holds the secret of the pseudonyms",
    },
    "layout": {"choices": LAYOUTS, "help": "the jobs that are to read the new source"},
    "batch": {
        "help": "a name for these rows; a name that has been seen is not taken again"
    },
    "tables": {"nargs": "+", "metavar": "TABLE", "help": "the names of source tables"},
    "report": {"choices": LOADS},
    "stream": {"choices": STREAMS},
    "table": {"help": "the name of a source table"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of the names that 'list' shows",
    },
}


@dataclass
class Site:
    """Sources, targets and stores resolved lazily from the command-line options."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def source(self) -> Source:
        return self._source(self.options.source)

    @cached_property
    def catalog(self) -> Source:
        return self._source(self.options.catalog or self.options.source)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            Folder(self.spark, self.options.warehouse),
            self.audit_log(self.options.audit),
        )

    def audit_log(self, location: str | None) -> AuditLog | None:
        if location is None:
            return None
        database = resolve_database(self.spark, location)
        return (
            AuditLog.in_database(database)
            if database
            else AuditLog.in_folder(Folder(self.spark, location))
        )

    @cached_property
    def statistics(self) -> Statistics:
        if self.options.statistics is None:
            return self.warehouse.statistics
        if database := resolve_database(self.spark, self.options.statistics):
            return DatabaseStatisticsStore(DatabaseTable(database, "facility_stats"))
        raise SystemExit("--statistics must name a database")

    @cached_property
    def targets(self) -> list[Target]:
        return [
            self._target(*spec) for spec in self.options.target or []
        ] or self.warehouse.targets()

    @property
    def inbox(self) -> ParquetSource:
        if not isinstance(self.source, ParquetSource):
            raise SystemExit("streams read folders; copy from a database with catch-up")
        return self.source

    def catalog_entry(self, table_name: str) -> replication.Entry:
        entries = replication.resolve_catalog_entries(
            self.source, [table_name], self.catalog
        )
        entries_by_table = {entry.table_name: entry for entry in entries}
        entry = entries_by_table.get(
            table_name,
            replication.Entry(table_name, error="the catalog does not list it"),
        )
        if entry.error:
            raise SystemExit(f"{table_name}: {entry.error}")
        return entry

    def _source(self, location: str) -> Source:
        if location.endswith(".json"):
            return build_source_from_config(
                self.spark, json.loads(Path(location).read_text())
            )
        return build_source_from_config(
            self.spark, {"place": location, "split": dict(self.options.split or [])}
        )

    def _target(self, name: str, location: str) -> Target:
        if database := resolve_database(self.spark, location):
            return DatabaseTarget(
                name, database, getattr(self.options, "add_columns", False)
            )
        return FolderTarget(name, Folder(self.spark, location))


def nightly(site: Site, options: argparse.Namespace) -> Outcomes:
    """Run the three monthly loads and replication; rerun on the same day to resume."""
    return run_nightly(
        site.source,
        site.warehouse,
        site.targets,
        options.as_of,
        facility_ids=options.facility,
        include_last_day=options.include_last_day,
        statistics=site.statistics,
        lookback=options.lookback,
        tables=options.tables,
        catalog_source=site.catalog,
        replication_audit=site.audit_log(options.replication_audit),
        retry_delay=options.retry_delay,
    )


def load(site: Site, options: argparse.Namespace) -> None:
    """Load one monthly report into the statistics table."""
    LOADS[options.report].run(
        site.source,
        site.warehouse,
        options.as_of,
        options.facility,
        options.include_last_day,
        site.statistics,
    )


def snapshot(site: Site, options: argparse.Namespace) -> None:
    """Write the daily statistics snapshot with all measures in one step."""
    snapshots.load_snapshot(
        site.source,
        site.warehouse,
        options.as_of,
        options.facility,
        options.include_last_day,
    )


def backfill(site: Site, options: argparse.Namespace) -> None:
    """Recompute statistics for complete past months."""
    snapshots.backfill(
        site.source,
        site.warehouse,
        options.first_month,
        options.last_month,
        options.facility,
    )


def close_months(site: Site, options: argparse.Namespace) -> None:
    """Roll up the daily snapshots to one row per facility and month."""
    snapshots.close_months(site.statistics.read(), site.warehouse)


def replicate(site: Site, options: argparse.Namespace) -> Outcomes:
    """Replicate each catalog table's rows within the lookback window to the targets."""
    window = (options.as_of, options.lookback)
    staging_writer = STAGING_WRITERS[options.staging]
    locations = site.source, site.warehouse, site.targets
    return replication.replicate(
        *locations, *window, options.tables, site.catalog, staging_writer
    )


def replicate_evolving(site: Site, options: argparse.Namespace) -> Outcomes:
    """Replicate new rows with schema evolution (added columns and widened types)."""
    replicate_to = partial(
        evolution.replicate_evolving,
        site.source,
        site.warehouse,
        as_of=run_clock(options.as_of),
    )
    return [
        result
        for target in site.targets
        for result in replicate_to(target, options.tables)
    ]


def poll(site: Site, options: argparse.Namespace) -> Outcomes | None:
    """Incrementally replicate each catalog table from its stored entry-time watermark."""
    job = CatalogPollingJob(
        site.source, site.warehouse, site.targets, options.tables, site.catalog
    )
    if options.every is None:
        return job.poll(run_clock(options.as_of) - options.delay)
    for streaming_query in job.follow(options.every, options.delay):
        streaming_query.awaitTermination()
    return None


def repair(site: Site, options: argparse.Namespace) -> None:
    """Reconcile a catalog table with its replica in each target and fix all differences."""
    entry = site.catalog_entry(options.table)
    as_of = run_clock(options.as_of)
    source_df = replication.to_target_format(entry.rows, entry.column_names)
    time_column = dict(
        zip(map(str.lower, entry.rows.columns), entry.column_names, strict=True)
    )[ENTRY_TIME_COLUMN]
    for target in site.targets:
        replica = target.table(entry.table_name, source_df.schema)
        name = f"{target.name}_{entry.table_name}"
        result = resync.resync(
            source_df, replica, site.warehouse, name, as_of, time_column, options.until
        )
        print(
            f"{target.name}: {result.rows_added} rows added, {result.rows_removed} removed"
        )


def pseudonymise(site: Site, options: argparse.Namespace) -> Outcomes:
    """Copy pseudonymised patient tables to development targets, without names, addresses or notes."""
    if not options.target:
        raise SystemExit("name a --target, as the default ones hold real data")
    copy_to = partial(pseudonyms.copy_pseudonymised, site.source, site.warehouse)
    return [
        result
        for target in site.targets
        for result in copy_to(target, options.secret_file.read_text().strip())
    ]


def land(site: Site, options: argparse.Namespace) -> None:
    """Copy the source to a landing area partitioned by month, so nightly jobs read only one partition."""
    landing.land(site.source, Folder(site.spark, options.into), LAYOUTS[options.layout])


def refresh(site: Site, options: argparse.Namespace) -> None:
    """Refresh the landing partitions that contain any of the given days."""
    if options.days is None:
        raise SystemExit("name the --days to refresh")
    landing.refresh_partitions(
        site.source, Folder(site.spark, options.into), options.days
    )


def load_sites(site: Site, options: argparse.Namespace) -> Outcomes:
    """Load daily statistics from multiple sites into one table. The source provides the facility master."""
    site_configs = json.loads(options.sites.read_text())
    sources = {
        name: build_source_from_config(site.spark, config)
        for name, config in site_configs.items()
    }
    return sites.load_sites(
        sources, site.source, site.warehouse, options.as_of, options.include_last_day
    )


def start_upkeep(site: Site, options: argparse.Namespace) -> None:
    """Initialise last month's statistics from the current tables, for incremental updates by apply-changes."""
    upkeep.StatisticsUpkeep(
        site.warehouse, site.source.checked("facilities"), options.as_of
    ).start(site.source)


def apply_changes(site: Site, options: argparse.Namespace) -> None:
    """Incrementally update last month's statistics from a batch of removed and added rows."""

    def read_if_exists(location: str | None, name: str) -> DataFrame | None:
        exists = (
            location and (Folder(site.spark, location) / f"{name}.parquet").exists()
        )
        return ParquetSource(site.spark, location).stored(name) if exists else None

    changes = {
        name: upkeep.Change(
            read_if_exists(options.removed, name), read_if_exists(options.added, name)
        )
        for name in ACTIVITY_TABLES
    }
    if all(
        change.removed is None and change.added is None for change in changes.values()
    ):
        raise SystemExit(
            "neither --removed nor --added holds any of the activity tables"
        )
    statistics = upkeep.StatisticsUpkeep(
        site.warehouse, site.source.checked("facilities"), options.as_of
    )
    statistics.apply(options.batch, changes)


def load_store(site: Site, options: argparse.Namespace) -> None:
    """Load the source's inpatient records and documents into the reporting store."""
    tables = map(site.source.checked, ("admissions", "patient_profiles"))
    reporting_store.ReportingStore(site.warehouse, options.buckets).load(
        options.batch, *tables
    )


def compact_store(site: Site, options: argparse.Namespace) -> None:
    """Compact the small files left by loads in the reporting store's buckets."""
    print(
        f"{reporting_store.ReportingStore(site.warehouse).compact()} folders replaced"
    )


def store_report(site: Site, options: argparse.Namespace) -> None:
    """Generate the inpatient report for any month from the reporting store."""
    report_args = run_clock(options.as_of), options.facility, options.include_last_day
    store = reporting_store.ReportingStore(site.warehouse)
    _deliver(store.report(site.source.checked("facilities"), *report_args), options)


def summarise_contacts(site: Site, options: argparse.Namespace) -> None:
    """Write daily summaries of the patients seen by each facility and service."""
    ContactSummaries(site.warehouse).summarise(site.source, options.days)


def patients_served(site: Site, options: argparse.Namespace) -> None:
    """Count distinct patients per facility, month and network, from the stored daily summaries."""
    _deliver(ContactSummaries(site.warehouse).patients_served(options.days), options)


def patient_turnover(site: Site, options: argparse.Namespace) -> None:
    """Count each facility's new, retained, returned and lapsed patients per month, from the stored daily summaries."""
    _deliver(
        ContactSummaries(site.warehouse).turnover(run_clock(options.as_of)), options
    )


def initial_load(site: Site, options: argparse.Namespace) -> Outcomes:
    """Load the full history of every catalog table into new targets."""
    entries = replication.resolve_catalog_entries(
        site.source, options.tables, site.catalog
    )
    return [
        result
        for target in site.targets
        for result in replication.load_history(entries, site.warehouse, target)
    ]


def follow_catalog(site: Site, options: argparse.Namespace) -> Outcomes:
    """Run a full load for new catalog tables; for the rest, load only rows entered since the last run."""
    as_of = run_clock(options.as_of)
    sync_target = partial(
        onboarding.follow_catalog,
        site.source,
        site.catalog,
        site.warehouse,
        as_of=as_of,
    )
    return [result for target in site.targets for result in sync_target(target)]


def compact(site: Site, options: argparse.Namespace) -> None:
    """Compact a table's small batches in each folder target into large files, partitioned by month."""
    for target in site.targets:
        if not isinstance(target, FolderTarget):
            raise SystemExit(f"{target.name} is a database, which needs no compaction")
        compaction.compact(
            target.stored_table(options.table),
            options.time_column,
            options.file_mb << 20,
        )


def catch_up(site: Site, options: argparse.Namespace) -> Outcomes:
    """Replicate all rows of a catalog table that have become visible since the last run to the targets."""
    entry = site.catalog_entry(options.table)
    replicator = CatchUpReplicator(site.warehouse, entry.table_name, entry.rows.schema)
    replicator.run(entry.rows, options.as_of)
    return [
        result
        for target in site.targets
        for result in replicator.forward(target, entry.column_names)
    ]


def log_outcomes(site: Site, options: argparse.Namespace) -> None:
    """Append the scheduler's task outcomes to the audit logs."""
    outcomes_df = site.source.checked("task_outcomes")
    site.warehouse.audit.add_successes(outcomes_df)
    site.warehouse.audit.add_failures(outcomes_df)


def load_documents(site: Site, options: argparse.Namespace) -> None:
    """Load patient documents from staged CSV records and quarantine invalid records."""
    DocumentIngestion(site.warehouse).load(site.source.checked("staged_lines"))


def validate_admissions(site: Site, options: argparse.Namespace) -> None:
    """Validate inpatient records and split them into clean and quarantine tables."""
    AdmissionIngestion(site.warehouse).validate(site.source, options.as_of)


def merge_admissions(site: Site, options: argparse.Namespace) -> None:
    """Merge inpatient records into the current admissions table."""
    maintenance.CurrentAdmissions(site.warehouse).merge(
        site.source.checked("admissions")
    )


def merge_replica(site: Site, options: argparse.Namespace) -> None:
    """Merge the patient master into the warehouse replica, seeding it from the source replica on first run."""
    replica = maintenance.PatientReplica(site.warehouse)
    if not replica.table.current().number:
        replica.table.replace(site.source.checked("patients_replica"))
    replica.merge(site.source.checked("patients"))


def purge_patients(site: Site, options: argparse.Namespace) -> None:
    """Propagate patient master purges to the warehouse tables, seeding them from the source on first run."""
    purge = PatientPurge(site.warehouse)
    for name, table in purge.tables.items():
        if not table.current().number:
            table.replace(site.source.checked(name))
    purge.run(site.source.checked("patients"), options.as_of)


def patient_history(site: Site, options: argparse.Namespace) -> None:
    """Write the effective-dated address and deposit history from the row versions in the source replica."""
    master_df = site.source.checked("patients")
    replica_df = site.source.checked("patients_replica")
    maintenance.PatientReplica(site.warehouse).write_history(master_df, replica_df)


def archive_visits(site: Site, options: argparse.Namespace) -> None:
    """Archive closed months in the warehouse visit tables, seeding the tables from the source on first run."""
    store = maintenance.VisitStore(site.warehouse)
    for name, table in {"visits": store.live, "visits_archive": store.archive}.items():
        if not table.current().number:
            table.replace(site.source.checked(name))
    store.archive_before(month_start(run_clock(options.as_of)))


def stream(site: Site, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    STREAMS[options.stream](site.inbox, site.warehouse).start(
        options.every
    ).awaitTermination()


def stream_copy(site: Site, options: argparse.Namespace) -> None:
    """Stream a catalog table's incoming files to the targets."""
    column_names = site.catalog_entry(options.table).column_names
    job = feeds.ReplicationJob(
        site.inbox, site.warehouse, site.targets, options.table, column_names
    )
    job.start(options.every).awaitTermination()


def superseded(site: Site, options: argparse.Namespace) -> None:
    """List data paths superseded by newer table versions. Nothing is deleted."""
    warehouse = site.warehouse
    for path in [
        *warehouse.superseded(),
        *reporting_store.superseded(warehouse),
        *upkeep.superseded(warehouse),
    ]:
        print(path)


def query(site: Site, options: argparse.Namespace) -> None:
    """Evaluate a named query on a folder of source tables."""
    query_fn = get_named_queries()[options.name]
    use_as_of = (
        options.as_of is not None and "as_of" in inspect.signature(query_fn).parameters
    )
    _deliver(
        query_fn(
            site.spark,
            options.source,
            **({"as_of": options.as_of} if use_as_of else {}),
        ),
        options,
    )


def _deliver(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


_SITE_OPTIONS = ("--source", "--split", "--warehouse", "--audit")
_REPORT_OPTIONS = ("--as-of", "--facility", "--include-last-day")
_REPLICATION_OPTIONS = (*_SITE_OPTIONS, "--catalog", "--target")

COMMANDS: dict[Callable[[Site, argparse.Namespace], Outcomes | None], Sequence[str]] = {
    nightly: (
        *_REPLICATION_OPTIONS,
        *_REPORT_OPTIONS,
        "--statistics",
        "--replication-audit",
        "--lookback",
        "--tables",
        "--retry-delay",
    ),
    load: ("report", *_SITE_OPTIONS, *_REPORT_OPTIONS, "--statistics"),
    snapshot: (*_SITE_OPTIONS, *_REPORT_OPTIONS),
    backfill: (*_SITE_OPTIONS, "--first-month", "--last-month", "--facility"),
    close_months: ("--warehouse", "--audit", "--statistics"),
    load_sites: (*_SITE_OPTIONS, "--sites", "--as-of", "--include-last-day"),
    start_upkeep: (*_SITE_OPTIONS, "--as-of"),
    apply_changes: ("batch", *_SITE_OPTIONS, "--removed", "--added", "--as-of"),
    land: ("layout", "--source", "--split", "--into"),
    refresh: ("--source", "--split", "--into", "--days"),
    load_store: ("batch", *_SITE_OPTIONS, "--buckets"),
    compact_store: ("--warehouse", "--audit"),
    store_report: (*_SITE_OPTIONS, *_REPORT_OPTIONS, "--output"),
    summarise_contacts: (*_SITE_OPTIONS, "--days"),
    patients_served: ("--warehouse", "--audit", "--days", "--output"),
    patient_turnover: ("--warehouse", "--audit", "--as-of", "--output"),
    replicate: (
        *_REPLICATION_OPTIONS,
        "--as-of",
        "--lookback",
        "--tables",
        "--staging",
    ),
    replicate_evolving: (
        "tables",
        *_SITE_OPTIONS,
        "--target",
        "--as-of",
        "--add-columns",
    ),
    poll: (*_REPLICATION_OPTIONS, "--as-of", "--tables", "--every", "--delay"),
    repair: ("table", *_REPLICATION_OPTIONS, "--as-of", "--until"),
    pseudonymise: (*_SITE_OPTIONS, "--target", "--secret-file"),
    initial_load: (*_REPLICATION_OPTIONS, "--tables"),
    follow_catalog: (*_REPLICATION_OPTIONS, "--as-of"),
    catch_up: ("table", *_REPLICATION_OPTIONS, "--as-of"),
    compact: (
        "table",
        "--warehouse",
        "--audit",
        "--target",
        "--time-column",
        "--file-mb",
    ),
    log_outcomes: _SITE_OPTIONS,
    load_documents: _SITE_OPTIONS,
    validate_admissions: (*_SITE_OPTIONS, "--as-of"),
    merge_admissions: _SITE_OPTIONS,
    merge_replica: _SITE_OPTIONS,
    purge_patients: (*_SITE_OPTIONS, "--as-of"),
    patient_history: _SITE_OPTIONS,
    archive_visits: (*_SITE_OPTIONS, "--as-of"),
    stream: ("stream", *_SITE_OPTIONS, "--every"),
    stream_copy: ("table", *_REPLICATION_OPTIONS, "--every"),
    superseded: ("--warehouse", "--audit"),
    query: ("name", "--source", "--as-of", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardbook", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for small tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(
        command=None
    )
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return the exit status."""
    outcomes = options.command(Site(spark, options), options) or []
    for outcome in outcomes:
        print(outcome)
    return int(any(outcome.status == FAILED for outcome in outcomes))


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, query_fn in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    name = f"wardbook {options.command.__name__}"
    spark = (
        build_local_session(name, options.local)
        if options.local
        else build_session(name)
    )
    try:
        return run(spark, options)
    finally:
        cleanup_scratch(spark)
        spark.stop()
