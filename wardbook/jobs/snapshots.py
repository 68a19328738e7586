"""Batch jobs that write complete statistics rows: daily snapshot, backfill and month-end close."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import (
    DAY,
    TimeLike,
    Period,
    month_start,
    previous_month,
    run_clock,
)
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import snapshot
from wardbook.plans.cohorts import FacilityIds
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import REPORT_TIME_COLUMNS
from wardbook.sources.source import Source
from wardbook.sources.tables import PublishedTable


def load_snapshot(
    source: Source,
    warehouse: Warehouse,
    as_of: TimeLike | None = None,
    facility_ids: FacilityIds = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Write the daily snapshot with all ten metrics in one step and return the stored rows."""
    as_of = run_clock(as_of)
    audit_run = warehouse.audit.run("facility_snapshot_load", as_of)
    with audit_run.task(LOAD_TASK):
        tables = read_report_inputs(source, previous_month(as_of))
        snapshot_df = snapshot.build_daily_snapshot(
            tables, as_of, facility_ids, include_last_day
        )
        stored_df = replace_snapshots(
            warehouse, snapshot_df, lambda day: day == as_of.date(), facility_ids
        )
    audit_run.record_facilities(stored_df)
    return stored_df


def backfill(
    source: Source,
    warehouse: Warehouse,
    first_month: TimeLike | None = None,
    last_month: TimeLike | None = None,
    facility_ids: FacilityIds = None,
) -> DataFrame:
    """Recompute full months (all closed months by default) and return their stored snapshots."""
    now = run_clock()
    months = Period.months(first_month, last_month or month_start(now, -1))
    audit_run = warehouse.audit.run("snapshot_backfill", now)
    with audit_run.task(LOAD_TASK):
        snapshot_df = snapshot.build_month_end_snapshots(
            read_report_inputs(source, months), months, facility_ids
        )
        stored_df = replace_snapshots(
            warehouse,
            snapshot_df,
            lambda day: day.day == 1 and months.first < day <= months.last + DAY,
            facility_ids,
        )
    audit_run.record_facilities(stored_df)
    return stored_df


def close_months(statistics_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Roll daily snapshots up into the monthly table, overwriting any previous close, and return the result."""
    monthly_df = snapshot.finalize_monthly_statistics(statistics_df)
    table = PublishedTable(warehouse.folder / "facility_months", monthly_df.schema)
    table.replace(monthly_df)
    return table.read()


def read_report_inputs(source: Source, period: Period) -> dict[str, DataFrame]:
    """Read and validate the input tables for a reporting period."""
    source = source.focused_on(period, REPORT_TIME_COLUMNS)
    return {name: source.checked(name) for name in snapshot.SNAPSHOT_INPUTS}


def replace_snapshots(
    warehouse: Warehouse,
    snapshot_df: DataFrame,
    is_target_date: Callable[[date], bool],
    facility_ids: FacilityIds = None,
    marks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Overwrite the stored rows in this run's scope with ``snapshot_df``, even for facilities that now have no rows."""
    table = warehouse.statistics.table
    in_scope = F.expr(
        "add_months(make_date(year, month, 1), 1) = trunc(snapshot_date, 'MM')"
    )
    if facility_ids is not None:
        in_scope &= F.col("facility_id").isin(list(facility_ids))

    def get_target_partitions() -> list[str]:
        return [
            day for day in table.partitions() if is_target_date(date.fromisoformat(day))
        ]

    table.rewrite(
        lambda stored_df: stored_df.filter(~in_scope).unionByName(snapshot_df),
        get_target_partitions(),
        marks,
    )
    return table.read(get_target_partitions()).filter(in_scope)
