"""Audit log rows and job health metrics derived from task outcomes.

Outcomes may be redelivered as exact duplicates. Every function here counts each outcome only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import (
    MINUTE,
    TimeLike,
    timestamp_ntz_literal,
    elapsed_whole_units,
)
from wardbook.functions.sql import named
from wardbook.functions.text import error_signature, format_timestamp_seconds
from wardbook.operators.merge import latest_per_key
from wardbook.operators.ordered import first_after, with_running_aggregates
from wardbook.plans.cohorts import filter_not_null
from wardbook.schemas import AUDIT_FAILURE, AUDIT_SUCCESS, NOTICES

# Audit log text: the success template (task, job, run time) and the placeholder for a missing error message.
SUCCESS_MESSAGE = "Task %s in DAG %s succeeded on %s."
NO_ERROR_TEXT = "None"

# Job and task IDs as defined in the scheduler.
REPLICATION_JOB = "replication"
EXPORT_TASK = "export"
LOAD_TASK = "load"
REPLICATION_LOAD_TASKS = ("load_primary", "load_secondary")

IS_FAILURE = f"status = '{FAILED}'"
IS_SUCCESSFUL_LOAD = f"status = '{SUCCEEDED}' AND startswith(task_id, '{LOAD_TASK}')"

# Label and source column for each alert line. Lines with a null value are omitted.
_ALERT_LINES = {
    "Table": "table_name",
    "Facility": "facility_id",
    "Retries": "retry_count",
    "Error": "error_message",
}


def success_rows(outcomes: DataFrame) -> DataFrame:
    """Return one success log row per successful load."""
    loads = outcomes.filter(IS_SUCCESSFUL_LOAD)
    deduplicated = loads.selectExpr(
        "outcome_id", "task_id", "job_id", "run_at", "facility_id", "facility_name"
    ).distinct()
    message = F.format_string(
        SUCCESS_MESSAGE, "task_id", "job_id", format_timestamp_seconds("run_at")
    )
    return deduplicated.withColumn("message", message).selectExpr(*AUDIT_SUCCESS.names)


def failure_rows(outcomes: DataFrame) -> DataFrame:
    """Return one failure log row per task failure, including the full error message."""
    deduplicated = (
        outcomes.filter(IS_FAILURE).selectExpr(*AUDIT_FAILURE.names).distinct()
    )
    return deduplicated.fillna(NO_ERROR_TEXT, ["error_message"])


def open_alerts(outcomes: DataFrame) -> DataFrame:
    """Build an email alert for each run and task whose latest outcome is a failure."""
    open_failures = latest_per_key(
        outcomes, ["run_id", "task_id"], ["outcome_id"]
    ).filter(IS_FAILURE)
    return _format_alerts(open_failures).select(
        "outcome_id", "run_id", "task_id", "subject", "body"
    )


def notices(failure_log: DataFrame) -> DataFrame:
    """Build an email alert for each row of a failure log."""
    return _format_alerts(failure_log).select(NOTICES.names)


def _format_alerts(failures: DataFrame) -> DataFrame:
    body = F.concat_ws(
        "\n",
        F.format_string(
            "The run of %s needs attention.", format_timestamp_seconds("run_at")
        ),
        *(
            F.expr(f"'{label}: ' || {name}")
            for label, name in _ALERT_LINES.items()
            if name in failures.columns
        ),
    )
    return failures.withColumns(
        {
            "subject": F.format_string("%s failed in %s", "task_id", "job_id"),
            "body": body,
        }
    )


def failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Group consecutive failures of a task into incidents, each with its first error and recovery time."""
    partition_keys = ["job_id", "task_id", "table_name", "facility_id"]
    order_by = ["run_at", "outcome_id"]
    finished = outcomes.filter(f"status IN ('{SUCCEEDED}', '{FAILED}')")
    deduplicated = finished.selectExpr(
        *partition_keys, *order_by, f"{IS_FAILURE} AS is_failure", "error_message"
    ).distinct()
    # Consecutive failures share the same next success, so it serves as the streak's grouping key.
    recovery = {
        "recovery": first_after(
            F.expr("if(is_failure, NULL, struct(run_at, outcome_id))")
        )
    }
    return (
        with_running_aggregates(
            deduplicated, partition_keys, order_by, recovery, census=finished
        )
        .filter("is_failure")
        .groupBy(*partition_keys, "recovery")
        .agg(
            *named(
                opening="min(struct(run_at, outcome_id, error_message))",
                failures="count(*)",
            )
        )
        .selectExpr(
            "opening.outcome_id AS first_outcome_id",
            *partition_keys,
            "opening.run_at AS started_at",
            "failures",
            "opening.error_message AS first_error",
            "recovery.run_at AS recovered_at",
        )
    )


def failure_signatures(outcomes: DataFrame) -> DataFrame:
    """Aggregate failures by job and error signature."""
    signature = error_signature("error_message").alias("signature")
    deduplicated = (
        outcomes.filter(IS_FAILURE)
        .select("outcome_id", "run_id", "job_id", "run_at", signature)
        .distinct()
    )
    return deduplicated.groupBy("job_id", "signature").agg(
        *named(
            failures="count(*)",
            runs="count(DISTINCT run_id)",
            first_seen="min(run_at)",
            last_seen="max(run_at)",
        )
    )


def load_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Reconcile each successful export's row count with the latest outcome of each expected load."""
    latest_outcomes = {
        task: f"max(struct(outcome_id, job_id, status, row_count)) FILTER (WHERE task_id = '{task}')"
        for task in (EXPORT_TASK, LOAD_TASK, *REPLICATION_LOAD_TASKS)
    }
    runs = (
        outcomes.groupBy("run_id")
        .agg(*named(**latest_outcomes))
        .filter(f"{EXPORT_TASK}.status = '{SUCCEEDED}'")
    )

    def build_task_map(*tasks: str) -> str:
        return "map(" + ", ".join(f"'{task}', `{task}`" for task in tasks) + ")"

    expected_loads = f"if({EXPORT_TASK}.job_id = '{REPLICATION_JOB}', {build_task_map(*REPLICATION_LOAD_TASKS)}, {build_task_map(LOAD_TASK)})"
    verdict = f"""CASE WHEN loaded IS NULL THEN 'missing'
                       WHEN loaded.status = '{FAILED}' THEN 'failed'
                       WHEN loaded.row_count < exported.row_count THEN 'short'
                       WHEN loaded.row_count > exported.row_count THEN 'excess'
                       WHEN loaded.row_count = exported.row_count THEN 'equal'
                       ELSE 'unknown' END"""
    loads = runs.selectExpr(
        "run_id",
        f"{EXPORT_TASK} AS exported",
        f"explode({expected_loads}) AS (task_id, loaded)",
    )
    return loads.select(
        "run_id",
        "task_id",
        "exported.job_id",
        *named(
            exported_rows="exported.row_count",
            loaded_rows="loaded.row_count",
            verdict=verdict,
        ),
    )


def freshness(outcomes: DataFrame, as_of: TimeLike) -> DataFrame:
    """Compute replication lag at ``as_of`` and the longest gap between healthy runs, per table and target."""
    replica_keys = ["table_name", "target"]
    loads = (
        filter_not_null(outcomes, *replica_keys)
        .filter(f"job_id = '{REPLICATION_JOB}'")
        .filter(F.col("run_at") <= timestamp_ntz_literal(as_of))
    )
    runs = loads.groupBy(*replica_keys, "run_at").agg(
        *named(
            good_at=f"max(if(status IN ('{SUCCEEDED}', '{SKIPPED}'), run_at, NULL))",
            failed=f"count(DISTINCT if({IS_FAILURE}, outcome_id, NULL))",
        )
    )
    with_next_good_at = with_running_aggregates(
        runs,
        replica_keys,
        ["run_at"],
        {"next_good_at": first_after(F.col("good_at"))},
        census=loads,
    )
    return with_next_good_at.groupBy(*replica_keys).agg(
        F.max("good_at").alias("last_good_at"),
        elapsed_whole_units(
            F.max("good_at"), timestamp_ntz_literal(as_of), MINUTE
        ).alias("lag_minutes"),
        F.max(
            elapsed_whole_units(F.col("good_at"), F.col("next_good_at"), MINUTE)
        ).alias("longest_gap_minutes"),
        *named(
            failures="sum(failed)",
            failures_since="sum(if(coalesce(good_at, next_good_at) IS NULL, failed, 0))",
        ),
    )
