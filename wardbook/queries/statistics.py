"""Named queries that load or aggregate the statistics table."""

from dataclasses import astuple
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike, month_start, run_clock, day_period
from wardbook.jobs import landing, snapshots
from wardbook.jobs.monthly import INPATIENT_LOAD, LAB_LOAD, OUTPATIENT_LOAD, MonthlyLoad
from wardbook.jobs.nightly import run_nightly
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import update_where
from wardbook.plans import snapshot
from wardbook.plans.cohorts import FacilityIds
from wardbook.queries.common import AS_OF, read, read_for_report
from wardbook.queries.inpatient import discharge_counts
from wardbook.queries.lab import lab_monthly
from wardbook.queries.outpatient import outpatient_monthly
from wardbook.schemas import BIGINT, LAB_MEASURES, REPLICATED_TABLES, TEXT, columns
from wardbook.sources.local import from_rows
from wardbook.sources.scratch import materialize, create_scratch_folder
from wardbook.sources.source import ParquetSource
from wardbook.sources.tables import CsvStagingArea


def outpatient_monthly_load(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Return the statistics table after the outpatient job inserts the rows for the run date."""
    return _run_load_and_read_statistics(
        OUTPATIENT_LOAD, ParquetSource(spark, data_dir), as_of, facility_ids
    )


def inpatient_monthly_load(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Return the statistics table after the inpatient job updates the rows for the run date."""
    return _run_load_and_read_statistics(
        INPATIENT_LOAD, ParquetSource(spark, data_dir), as_of, facility_ids
    )


def lab_monthly_load(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Return the statistics table after the lab job updates the rows for the run date."""
    return _run_load_and_read_statistics(
        LAB_LOAD, ParquetSource(spark, data_dir), as_of, facility_ids
    )


def stats_update_unkeyed(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the statistics table after an update with no join key.

    Every row for the run date gets the same discharge count. This is only correct for a single-facility
    table; the query demonstrates the effect on a table with multiple facilities.
    """
    statistics = _create_temp_warehouse(ParquetSource(spark, data_dir)).statistics
    updates_df = materialize(
        discharge_counts(spark, data_dir, as_of).drop("distinct_stays"), "updates"
    )
    statistics.update(
        updates_df,
        run_clock(as_of).date(),
        ["discharges"],
        [],
        order_by=["month", "year", "facility_id"],
    )
    return statistics.read()


def facility_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Compute each facility's daily snapshot of all ten measures without writing it."""
    tables = read_for_report(spark, data_dir, as_of, *snapshot.SNAPSHOT_INPUTS)
    return snapshot.build_daily_snapshot(
        dict(zip(snapshot.SNAPSHOT_INPUTS, tables, strict=True)), as_of, facility_ids
    )


def partitioned_snapshot(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Load the daily snapshot from sources partitioned by month, pruning each to a single partition."""
    folder = create_scratch_folder(spark, "landed")
    landed_source = landing.land(
        ParquetSource(spark, data_dir),
        folder,
        landing.REPORT_LAYOUTS,
        snapshot.SNAPSHOT_INPUTS,
    )
    return snapshots.load_snapshot(landed_source, Warehouse.scratch(spark), as_of)


def facility_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Write the statistics for the run date as a single snapshot and read it back."""
    return snapshots.load_snapshot(
        ParquetSource(spark, data_dir), Warehouse.scratch(spark), as_of, facility_ids
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_month: TimeLike | None = None,
) -> DataFrame:
    """Backfill dated snapshots for all closed months, including the last day of each month."""
    source = ParquetSource(spark, data_dir)
    return snapshots.backfill(
        source, Warehouse.scratch(spark), first_month, month_start(as_of, -1)
    )


def stats_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily snapshots to one row per facility and month, accounting for retries and lost updates."""
    return snapshots.close_months(
        *read(spark, data_dir, "facility_stats"), Warehouse.scratch(spark)
    )


def statistics_drift(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return last month's stored measures that are missing or no longer match the source tables."""
    (stored_df,) = read(spark, data_dir, "facility_stats")
    return snapshot.detect_drift(
        stored_df, facility_snapshot(spark, data_dir, as_of), month_start(as_of, -1)
    )


def nightly_run(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Stop the nightly run after its first job, resume it and return each job's result."""
    source = ParquetSource(spark, data_dir)
    warehouse = _create_temp_warehouse(source)
    options = {"tables": REPLICATED_TABLES, "retry_delay": timedelta(0)}
    run = partial(run_nightly, source, warehouse, warehouse.targets(), as_of, **options)
    run(stop_after=OUTPATIENT_LOAD.job_id)
    return from_rows(
        spark, map(astuple, run()), columns(job_id=TEXT, status=TEXT, row_count=BIGINT)
    )


def staged_outpatient_report(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Write the outpatient report to the CSV staging area and read it back."""
    report_df = outpatient_monthly(spark, data_dir, as_of)
    staging_area = CsvStagingArea(
        create_scratch_folder(spark, "staging"), report_df.schema, keep_empty=True
    )
    staging_area.replace(report_df)
    return staging_area.read()


def inserted_statistics_rows(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Insert the outpatient report into an empty statistics table and return the rows with defaults applied."""
    statistics = Warehouse.scratch(spark).statistics
    statistics.insert(
        outpatient_monthly(spark, data_dir, as_of), run_clock(as_of).date()
    )
    return statistics.read()


def lab_update_preview(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Preview the statistics table after the lab update without writing any data."""
    (statistics_df,) = read(spark, data_dir, "facility_stats")
    is_run_date = day_period(as_of).holds("snapshot_date")
    return update_where(
        statistics_df,
        lab_monthly(spark, data_dir, as_of),
        LAB_MEASURES,
        ["facility_id"],
        is_run_date,
    )


def _run_load_and_read_statistics(
    load: MonthlyLoad, source: ParquetSource, as_of: TimeLike, facility_ids: FacilityIds
) -> DataFrame:
    warehouse = _create_temp_warehouse(source)
    load.run(source, warehouse, as_of, facility_ids)
    return warehouse.statistics.read()


def _create_temp_warehouse(source: ParquetSource) -> Warehouse:
    warehouse = Warehouse.scratch(source.spark)
    warehouse.statistics.start_from(source.table("facility_stats"))
    return warehouse
