"""Named queries on task outcomes: audit logs and job health."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import outcomes
from wardbook.queries.common import AS_OF, read


def successful_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build success log rows from the task outcomes without writing them."""
    return outcomes.success_rows(*read(spark, data_dir, "task_outcomes"))


def failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build failure log rows from the task outcomes without writing them."""
    return outcomes.failure_rows(*read(spark, data_dir, "task_outcomes"))


def audit_success_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all successful loads to the success log and return its contents."""
    audit = Warehouse.scratch(spark).audit
    audit.add_successes(*read(spark, data_dir, "task_outcomes"))
    return audit.successes.read()


def audit_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all failed tasks to the failure log and return its contents."""
    audit = Warehouse.scratch(spark).audit
    audit.add_failures(*read(spark, data_dir, "task_outcomes"))
    return audit.failures.read()


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert email subject and body for each task whose latest attempt in a run failed."""
    return outcomes.open_alerts(*read(spark, data_dir, "task_outcomes"))


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of a task into incidents, each with its first error and recovery time."""
    return outcomes.failure_streaks(*read(spark, data_dir, "task_outcomes"))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's failures by error message, with numbers masked, to identify recurring causes."""
    return outcomes.failure_signatures(*read(spark, data_dir, "task_outcomes"))


def load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and exported row counts for each run and destination."""
    return outcomes.load_reconciliation(*read(spark, data_dir, "task_outcomes"))


def replication_freshness(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Report replication lag and the longest gap between successful or skipped loads, per table and target."""
    return outcomes.freshness(*read(spark, data_dir, "task_outcomes"), as_of)
