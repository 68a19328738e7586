"""Audit logging of job successes and failures."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.codes import FAILED, SUCCEEDED
from wardbook.functions.periods import TimeLike, format_run_label, timestamp_ntz_literal
from wardbook.functions.sql import named
from wardbook.functions.text import error_signature
from wardbook.operators.merge import union_all
from wardbook.plans.outcomes import (
    LOAD_TASK,
    SUCCESS_MESSAGE,
    failure_rows,
    success_rows,
)
from wardbook.schemas import AUDIT_FAILURE, AUDIT_SUCCESS, BIGINT, TEXT, columns
from wardbook.sources.database import Database, DatabaseTable
from wardbook.sources.folders import Folder
from wardbook.sources.local import from_rows
from wardbook.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Number of times a failed job is retried.
RETRIES = 1

_TASK_SCHEMA = columns(
    task_id=TEXT,
    status=TEXT,
    error_message=TEXT,
    facility_id=BIGINT,
    facility_name=TEXT,
)


def format_error(error: BaseException) -> str:
    """Format an exception for the failure log."""
    return f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class AuditLog:
    """Append-only success and failure tables, backed by files or a database, that record each outcome once."""

    spark: SparkSession
    successes: AppendTable | DatabaseTable
    failures: AppendTable | DatabaseTable
    logs_failures: bool = True

    @classmethod
    def in_folder(cls, folder: Folder) -> AuditLog:
        successes = AppendTable(folder / "audit_success", AUDIT_SUCCESS)
        return cls(
            folder.spark,
            successes,
            AppendTable(folder / "audit_failure", AUDIT_FAILURE),
        )

    @classmethod
    def in_database(cls, database: Database) -> AuditLog:
        return cls(
            database.spark,
            DatabaseTable(database, "audit_success"),
            DatabaseTable(database, "audit_failure"),
        )

    def before_retry(self) -> AuditLog:
        """Return a copy that logs only successes, for an attempt that will be retried on failure."""
        return replace(self, logs_failures=False)

    def add_successes(self, outcomes: DataFrame, series: str | None = None) -> None:
        """Append the successful loads in ``outcomes`` that are not already logged (within ``series``, if given)."""
        self.successes.append_missing(success_rows(outcomes), ["outcome_id"], series)

    def add_failures(self, outcomes: DataFrame, series: str | None = None) -> None:
        """Append the failures in ``outcomes`` that are not already logged (within ``series``, if given)."""
        self.failures.append_missing(failure_rows(outcomes), ["outcome_id"], series)

    def run(
        self, job_id: str, run_at: datetime, label: str | None = None
    ) -> AuditedRun:
        """Return the audit writer for one job run, identified by ``label`` or, by default, its run time."""
        return AuditedRun(
            self, job_id, run_at, f"{job_id}-{label or format_run_label(run_at)}"
        )


@dataclass(frozen=True)
class AuditedRun:
    """Writes the audit rows for one run. Reruns add no duplicates, but do log errors with a new signature."""

    audit: AuditLog
    job_id: str
    run_at: datetime
    series: str

    def record(self, tasks: Sequence[tuple[str, str, str | None]]) -> None:
        """Log tasks that are not facility-specific, given as ``(task_id, status, error_message)`` tuples."""
        outcomes = self._outcomes(
            from_rows(
                self.audit.spark, [(*task, None, None) for task in tasks], _TASK_SCHEMA
            )
        )
        statuses = {status for _, status, _ in tasks}
        if SUCCEEDED in statuses:
            self.audit.add_successes(outcomes, self.series)
        if FAILED in statuses and self.audit.logs_failures:
            self.audit.add_failures(outcomes, self.series)

    def record_facilities(self, report: DataFrame) -> None:
        """Log a successful load for each facility in a report."""
        constants = named(
            task_id=f"'{LOAD_TASK}'",
            status=f"'{SUCCEEDED}'",
            error_message="string(NULL)",
        )
        tasks = report.select(*constants, "facility_id", "facility_name")
        self.audit.add_successes(self._outcomes(tasks), self.series)

    @contextmanager
    def task(self, task_id: str) -> Iterator[None]:
        """Log any exception raised in the block as a failure of this task, then re-raise it."""
        try:
            yield
        except Exception as error:
            try:
                self.record([(task_id, FAILED, format_error(error))])
            except Exception:
                log.exception(
                    "the failure of %s in %s could not be logged", task_id, self.job_id
                )
            raise

    def _outcomes(self, tasks: DataFrame) -> DataFrame:
        # Mask numbers and generated IDs, which vary between attempts, to keep outcome_id stable.
        masked_message = F.regexp_replace("error_message", "[0-9a-f-]{8,}", "0")
        signature = F.when(
            F.col("error_message").isNotNull(), error_signature(masked_message)
        )
        return tasks.withColumns(
            {
                "outcome_id": F.xxhash64(
                    F.lit(self.series), "task_id", "status", "facility_id", signature
                ),
                "job_id": F.lit(self.job_id),
                "run_at": timestamp_ntz_literal(self.run_at),
                "retry_count": F.lit(RETRIES),
            }
        )


def build_audit_trail(
    logs: Mapping[str, AuditLog], notices: DataFrame, run_at: TimeLike
) -> DataFrame:
    """Combine one run's entries from several logs, with log location, job, facility, table, target, status and notice."""
    entries = []
    for location, audit_log in logs.items():
        task_id = F.regexp_extract("message", SUCCESS_MESSAGE % ("(.*)", ".*", ".*"), 1)
        tables = {
            SUCCEEDED: audit_log.successes.read().withColumn("task_id", task_id),
            FAILED: audit_log.failures.read(),
        }
        for status, df in tables.items():
            df = df.filter(F.col("run_at") == timestamp_ntz_literal(run_at))
            df = df.select("outcome_id", "job_id", "task_id", "facility_id")
            entries.append(
                df.withColumns(
                    {"audit_place": F.lit(location), "status": F.lit(status)}
                )
            )
    target, table_name = (
        F.nullif(
            F.regexp_extract("task_id", f"(?s)^{LOAD_TASK}_([^:]+)(:.*)", group),
            F.lit(""),
        )
        for group in (1, 2)
    )
    return (
        union_all(entries)
        .join(
            notices.selectExpr("outcome_id", "subject AS notice_subject"),
            "outcome_id",
            "left",
        )
        .withColumns({"table_name": F.substr(table_name, F.lit(2)), "target": target})
        .select(
            "audit_place",
            "job_id",
            "facility_id",
            "table_name",
            "target",
            "status",
            "notice_subject",
        )
    )
