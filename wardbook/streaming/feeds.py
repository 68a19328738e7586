"""Streaming jobs for feed replication, change monitoring, staged record ingestion and audit logging."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardbook.functions.periods import floor_time, run_clock
from wardbook.functions.sql import named
from wardbook.jobs.intake import (
    IS_LOADED,
    IS_REJECTED,
    DocumentIngestion,
    parse_documents,
)
from wardbook.jobs.replication import to_target_format, load_to_targets, record_loads
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import union_all
from wardbook.plans.cohorts import IS_LIVE, filter_not_null
from wardbook.plans.outcomes import IS_FAILURE, IS_SUCCESSFUL_LOAD
from wardbook.schemas import (
    AUDIT_FAILURE,
    BIGINT,
    DATE,
    SOURCE_TABLES,
    TEXT,
    TIME,
    columns,
)
from wardbook.session import run_concurrently
from wardbook.sources.source import ParquetSource
from wardbook.sources.tables import AppendTable, VersionedTable
from wardbook.sources.targets import Target
from wardbook.streaming.base import (
    ROCKSDB_STATE_STORE_CONFIG,
    StreamJob,
    accumulate_counts,
    upsert,
)


class ReplicationJob(StreamJob):
    """Replicates one table's incoming rows to every target, exactly once.

    If a target fails, the remaining targets are loaded before the stream stops. On restart, the
    micro-batch is replayed and targets that already committed it are skipped.
    """

    stores_changes = False

    def __init__(
        self,
        source: ParquetSource,
        warehouse: Warehouse,
        targets: Sequence[Target],
        table_name: str,
        column_names: Sequence[str] | None = None,
    ):
        super().__init__(source, warehouse)
        self.job_id = f"stream_replication_{table_name}"
        self.targets = targets
        self.table_name = table_name
        source_schema = source.schema_of(table_name)
        name_field_pairs = zip(
            column_names or source_schema.names, source_schema, strict=True
        )
        self.schema = StructType(
            [StructField(name, field.dataType) for name, field in name_field_pairs]
        )

    def changes(self) -> DataFrame:
        return to_target_format(self.source.stream(self.table_name), self.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        loads = load_to_targets(batch_df, self.table_name, batch_id, self.targets)
        record_loads(
            self.warehouse.audit.run(self.job_id, run_clock(), batch_id), loads
        )
        if errors := {load.target: load.error for load in loads if load.error}:
            raise RuntimeError(
                f"{self.table_name} could not be loaded into every target: {errors}"
            )

    def read(self) -> DataFrame:
        return union_all(
            target.read(self.table_name, self.schema).select(
                F.lit(target.name).alias("target"), "*"
            )
            for target in self.targets
        )


class ChangeMonitor(StreamJob):
    """Counts total and invalid incoming rows per table and entry-time window."""

    job_id = "stream_change_windows"
    tables = ("visits", "admissions", "patient_profiles", "requisitions")
    window = timedelta(minutes=10)

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        schema = columns(
            table_name=TEXT, window_start=TIME, row_count=BIGINT, invalid_rows=BIGINT
        )
        self.table = VersionedTable(
            warehouse.folder / "change_windows", schema, "year", "year(window_start)"
        )

    def changes(self) -> DataFrame:
        def read_change_events(table_name: str) -> DataFrame:
            is_invalid = (
                f"({IS_LIVE}) IS NOT TRUE"
                if "is_valid" in SOURCE_TABLES[table_name].names
                else "false"
            )
            df = filter_not_null(self.source.stream(table_name), "entered_at")
            return df.selectExpr(
                f"'{table_name}' AS table_name",
                "entered_at",
                f"{is_invalid} AS is_invalid",
            )

        return (
            union_all(map(read_change_events, self.tables))
            .groupBy(
                "table_name",
                floor_time("entered_at", self.window).alias("window_start"),
            )
            .agg(*named(row_count="count(*)", invalid_rows="count_if(is_invalid)"))
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        upsert(self.table, batch_df, ["table_name", "window_start"])

    def read(self) -> DataFrame:
        return self.table.read()


class StagedIngest(StreamJob):
    """Ingests staged CSV records as they arrive, quarantines invalid ones and logs per-file counts in a ledger.

    The query is stateless: each micro-batch appends partial counts to the ledger, which are aggregated on read.
    """

    job_id = "stream_staged_ingest"

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        self.intake = DocumentIngestion(warehouse)
        schema = columns(
            file_id=BIGINT,
            loaded_rows=BIGINT,
            rejected_rows=BIGINT,
            last_entered_at=TIME,
        )
        self.ledger = AppendTable(warehouse.folder / "documents_ledger", schema)

    def changes(self) -> DataFrame:
        return parse_documents(self.source.stream("staged_lines"))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        file_stats_df = batch_df.groupBy("file_id").agg(
            *named(
                loaded_rows=f"count_if({IS_LOADED})",
                rejected_rows=f"count_if({IS_REJECTED})",
                last_entered_at=f"max(entered_at) FILTER (WHERE {IS_LOADED})",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.intake.documents.append(batch_df.filter(IS_LOADED), batch_id),
            lambda: self.intake.quarantine.append(
                batch_df.filter(IS_REJECTED), batch_id
            ),
            lambda: self.ledger.append(file_stats_df, batch_id),
        )

    def read(self) -> DataFrame:
        agg_exprs = named(
            loaded_rows="sum(loaded_rows)",
            rejected_rows="sum(rejected_rows)",
            last_entered_at="max(last_entered_at)",
        )
        return self.ledger.read().groupBy("file_id").agg(*agg_exprs)


class AuditRouting(StreamJob):
    """Routes each task outcome to the success log, the failure log or neither, and counts outcomes per job and day."""

    job_id = "stream_audit_routing"
    default_settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        schema = columns(
            job_id=TEXT,
            run_day=DATE,
            success_rows=BIGINT,
            failure_rows=BIGINT,
            unlogged_rows=BIGINT,
        )
        self.table = VersionedTable(
            warehouse.folder / "job_reliability", schema, "year", "year(run_day)"
        )

    def changes(self) -> DataFrame:
        return (
            self.source.stream("task_outcomes")
            .select(*AUDIT_FAILURE.names, "status")
            .dropDuplicates(["outcome_id"])
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        counts_df = batch_df.select(
            "job_id",
            *named(
                run_day="to_date(run_at)",
                success_rows=f"bigint({IS_SUCCESSFUL_LOAD})",
                failure_rows=f"bigint({IS_FAILURE})",
                unlogged_rows=f"bigint(NOT ({IS_SUCCESSFUL_LOAD} OR {IS_FAILURE}))",
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.warehouse.audit.add_successes(batch_df, batch_id),
            lambda: self.warehouse.audit.add_failures(batch_df, batch_id),
            lambda: accumulate_counts(
                self.table, counts_df, ["job_id", "run_day"], batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()
