"""Nightly orchestration of the three monthly loads and replication, using a shared run timestamp."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import (
    MINUTE,
    TimeLike,
    run_clock,
    format_run_label,
    timestamp_ntz_literal,
)
from wardbook.jobs import replication
from wardbook.jobs.audit import RETRIES, AuditLog
from wardbook.jobs.monthly import INPATIENT_LOAD, LAB_LOAD, OUTPATIENT_LOAD, MonthlyLoad
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.catalog import LOOKBACK
from wardbook.plans.cohorts import FacilityIds
from wardbook.plans.outcomes import notices
from wardbook.session import parallel_map
from wardbook.sources.source import Source
from wardbook.sources.statistics import Statistics
from wardbook.sources.targets import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    job_id: str
    status: str
    row_count: int = 0


Job = Callable[[Warehouse], JobResult]


def run_nightly(
    source: Source,
    warehouse: Warehouse,
    targets: Sequence[Target],
    as_of: TimeLike | None = None,
    *,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
    statistics: Statistics | None = None,
    lookback: timedelta = LOOKBACK,
    tables: Collection[str] | None = None,
    catalog_source: Source | None = None,
    replication_audit: AuditLog | None = None,
    retry_delay: timedelta = MINUTE,
    stop_after: str | None = None,
) -> list[JobResult]:
    """Run the four jobs for ``as_of``, or only those up to and including ``stop_after``.

    ``as_of`` defaults to the timestamp of today's first run. Jobs that already succeeded for that timestamp
    are not rerun, so restarting an interrupted run resumes it. A failed job is retried once and does not
    block the others, except that the two update jobs depend on the insert job, which would otherwise
    overwrite their changes. Replication writes no table that the loads use, so it runs concurrently.

    Replication is audited in ``replication_audit`` if given; everything else uses the warehouse's audit log.
    A failure that persists after the retry is logged and added to the warehouse's notices table.
    """
    as_of = warehouse.tonight() if as_of is None else run_clock(as_of)
    log.info("nightly run for %s", as_of.isoformat())

    def make_monthly_job(load: MonthlyLoad) -> Job:
        args = (as_of, facility_ids, include_last_day, statistics)
        return lambda job_warehouse: JobResult(
            load.job_id, SUCCEEDED, load.run(source, job_warehouse, *args)
        )

    def run_replication(job_warehouse: Warehouse) -> JobResult:
        loads = replication.replicate(
            source, job_warehouse, targets, as_of, lookback, tables, catalog_source
        )
        status = FAILED if any(load.status == FAILED for load in loads) else SUCCEEDED
        return JobResult(
            replication.JOB_ID, status, sum(load.rows_held for load in loads)
        )

    jobs = {
        load.job_id: make_monthly_job(load)
        for load in (OUTPATIENT_LOAD, INPATIENT_LOAD, LAB_LOAD)
    }
    jobs[replication.JOB_ID] = run_replication
    scheduled_ids = list(jobs)
    if stop_after is not None:
        if stop_after not in jobs:
            raise ValueError(f"stop_after must be one of {scheduled_ids}")
        scheduled_ids = scheduled_ids[: scheduled_ids.index(stop_after) + 1]
    warehouses = {
        replication.JOB_ID: warehouse.with_audit(replication_audit or warehouse.audit)
    }

    def run_sequentially(job_ids: Sequence[str]) -> list[JobResult]:
        """Run jobs in order, skipping the rest if the first does not succeed."""
        results: list[JobResult] = []
        for job_id in job_ids:
            if results and results[0].status != SUCCEEDED:
                results.append(JobResult(job_id, SKIPPED))
            else:
                results.append(
                    _run_unless_succeeded(
                        job_id,
                        jobs[job_id],
                        warehouses.get(job_id, warehouse),
                        as_of,
                        retry_delay,
                    )
                )
        return results

    load_ids = [job_id for job_id in scheduled_ids if job_id != replication.JOB_ID]
    replication_ids = [
        job_id for job_id in scheduled_ids if job_id == replication.JOB_ID
    ]
    return [
        result
        for results in parallel_map(
            source.spark, run_sequentially, [load_ids, replication_ids]
        )
        for result in results
    ]


def _run_unless_succeeded(
    job_id: str, job: Job, warehouse: Warehouse, as_of: datetime, retry_delay: timedelta
) -> JobResult:
    """Return the saved result of a prior success, or run the job with retries and record success or failure."""
    result_dir = warehouse.folder / "finished_jobs" / format_run_label(as_of) / job_id
    if result_dir.exists():
        return JobResult(**result_dir.read_note("result.json"))
    for attempt in range(1 + RETRIES):
        if attempt:
            time.sleep(retry_delay.total_seconds())
        try:
            result = job(
                warehouse
                if attempt == RETRIES
                else warehouse.with_audit(warehouse.audit.before_retry())
            )
        except Exception:
            log.exception("attempt %d of %s failed", attempt + 1, job_id)
            result = JobResult(job_id, FAILED)
        if result.status == SUCCEEDED:
            with result_dir.draft() as draft:
                draft.write_note("result.json", asdict(result))
                draft.publish()
            return result
    _write_failure_notices(job_id, warehouse, as_of)
    return result


def _write_failure_notices(job_id: str, warehouse: Warehouse, as_of: datetime) -> None:
    """Write notices derived from the audit log. The failure remains audited even if this write fails."""
    try:
        failures_df = warehouse.audit.failures.read().filter(F.col("job_id") == job_id)
        failures_df = failures_df.filter(
            F.col("run_at") == timestamp_ntz_literal(as_of)
        )
        warehouse.notices.append_missing(
            notices(failures_df), ["outcome_id"], f"{job_id}-{format_run_label(as_of)}"
        )
    except Exception:
        log.exception("the notices of %s could not be written", job_id)
