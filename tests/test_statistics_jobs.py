"""Tests for the monthly loads, snapshot jobs and nightly run, using hand-calculated expected results."""

from dataclasses import astuple
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    assert_rows_equal,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.functions import periods
from wardbook.jobs import snapshots
from wardbook.jobs.audit import AuditLog, build_audit_trail
from wardbook.jobs.monthly import INPATIENT_LOAD, LAB_LOAD, OUTPATIENT_LOAD
from wardbook.jobs.nightly import run_nightly
from wardbook.jobs.warehouse import Warehouse
from wardbook.schemas import REQUISITIONS
from wardbook.sources.source import ParquetSource

LOADS = (OUTPATIENT_LOAD, INPATIENT_LOAD, LAB_LOAD)
NORTH_TODAY = (1, "North", 2, 2, 4, 3, 12, 2023, 4, 4, 2, 3, 2, 2, NOW.date())
NORTH_YESTERDAY = (
    1,
    None,
    None,
    None,
    70,
    None,
    12,
    2023,
    *[None] * 6,
    date(2024, 1, 14),
)
SOUTH_TODAY = (3, None, None, None, 90, None, 12, 2023, *[None] * 6, NOW.date())
ALL_SUCCEEDED = [
    ("outpatient_monthly_load", "succeeded", 1),
    ("inpatient_monthly_load", "succeeded", 1),
    ("lab_monthly_load", "succeeded", 1),
    ("catalog_replication", "succeeded", 2),
]


class FlakySource(ParquetSource):
    """A source that fails the first `failures` reads of `table_name` and records every table requested."""

    def __init__(self, source, table_name=None, failures=0):
        super().__init__(source.spark, source.folder)
        self.table_name = table_name
        self.failures = failures
        self.opened = []

    def checked(self, name):
        self.opened.append(name)
        if name == self.table_name and self.opened.count(name) <= self.failures:
            raise ConnectionError("the source is away")
        return super().checked(name)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("site"), **SITE_TABLES)
    )


@pytest.fixture
def seeded(warehouse, source):
    warehouse.statistics.start_from(source.table("facility_stats"))
    return warehouse


def nightly(source, warehouse, as_of=NOW, **options):
    results = run_nightly(
        source,
        warehouse,
        warehouse.targets()[:1],
        as_of,
        retry_delay=timedelta(0),
        **options,
    )
    return [astuple(result) for result in results]


def test_monthly_loads_build_daily_row_and_are_idempotent(source, seeded):
    for _ in range(2):
        assert [load.run(source, seeded, NOW) for load in LOADS] == [1, 1, 1]
        assert_rows_equal(
            seeded.statistics.read(), [NORTH_TODAY, NORTH_YESTERDAY, SOUTH_TODAY]
        )

    expected_audit_entries = [
        *((load, 1, "North") for load in LOADS),
        (INPATIENT_LOAD, 2, None),
    ]
    assert_rows_equal(
        seeded.audit.successes.read().drop("outcome_id"),
        [
            (
                load.job_id,
                NOW,
                f"Task load in DAG {load.job_id} succeeded on 2024-01-15 00:00:00.",
                *facility,
            )
            for load, *facility in expected_audit_entries
        ],
    )
    staged_file = next(Path(seeded.staging(LAB_LOAD.job_id, NOW).path).rglob("*.csv"))
    assert staged_file.read_text().splitlines() == [
        "lab_requests,samples_collected,reports_generated,facility_id,facility_name",
        "3,2,2,1,North",
    ]


def test_loading_empty_reports_is_a_noop(source, seeded):
    assert [load.run(source, seeded, NOW, facility_ids=[7]) for load in LOADS] == [
        0,
        0,
        0,
    ]
    assert seeded.statistics.table.current().number == 1
    assert (
        seeded.audit.successes.read().isEmpty()
        and seeded.audit.failures.read().isEmpty()
    )


def test_export_failure_is_audited_and_raised(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        LAB_LOAD.run(ParquetSource(spark, tmp_path / "nowhere"), warehouse, NOW)
    (failure,) = warehouse.audit.failures.read().collect()
    assert (failure.task_id, failure.job_id, failure.run_at, failure.retry_count) == (
        "export",
        LAB_LOAD.job_id,
        NOW,
        1,
    )
    assert "PATH_NOT_FOUND" in failure.error_message


def test_snapshot_overwrites_only_its_date_and_facilities(
    spark, source, seeded, tmp_path
):
    for _ in range(2):
        assert_rows_equal(
            snapshots.load_snapshot(source, seeded, NOW, facility_ids=[1]),
            [NORTH_TODAY],
        )
    assert_rows_equal(
        seeded.statistics.read(), [NORTH_TODAY, NORTH_YESTERDAY, SOUTH_TODAY]
    )
    assert seeded.audit.successes.read().count() == 1

    empty_source = ParquetSource(spark, write_tables(tmp_path / "empty"))
    assert_rows_equal(
        snapshots.load_snapshot(empty_source, seeded, NOW, facility_ids=[1]), []
    )
    assert_rows_equal(seeded.statistics.read(), [NORTH_YESTERDAY, SOUTH_TODAY])


def test_backfill_overwrites_its_months_and_preserves_other_snapshots(source, seeded):
    existing_rows = collect_rows(seeded.statistics.read())
    backfilled_rows = collect_rows(
        snapshots.backfill(source, seeded, last_month="2023-12-01")
    )
    december_df = snapshots.backfill(source, seeded, "2023-12-01", "2023-12-01")
    assert_rows_equal(
        december_df,
        [(1, "North", 3, 2, 5, 4, 12, 2023, 5, 5, 2, 3, 2, 2, date(2024, 1, 1))],
    )
    assert len(backfilled_rows) == 2
    assert_rows_equal(seeded.statistics.read(), existing_rows + backfilled_rows)


def test_month_close_keeps_latest_metrics_and_overwrites_previous_close(
    spark, warehouse
):
    daily_rows = records(
        "year month total_visits admissions snapshot_date",
        (2023, 12, 9, 5, "2024-01-13"),
        (2023, 12, 7, None, "2024-01-14"),
        (2023, 12, 8, None, "2024-01-14"),
    )
    snapshots.close_months(table(spark, "facility_stats", daily_rows[:1]), warehouse)
    closed_df = snapshots.close_months(
        table(spark, "facility_stats", daily_rows), warehouse
    )
    assert_rows_equal(
        closed_df.select("total_visits", "admissions", "discharges", "load_days"),
        [(8, 5, None, 2)],
    )


def test_interrupted_nightly_run_resumes_without_rerunning_completed_jobs(
    source, seeded
):
    assert (
        nightly(source, seeded, stop_after="outpatient_monthly_load")
        == ALL_SUCCEEDED[:1]
    )
    spy_source = FlakySource(source)
    assert nightly(spy_source, seeded) == ALL_SUCCEEDED
    assert "visits_archive" not in spy_source.opened
    assert (
        nightly(FlakySource(source, "facilities", failures=99), seeded) == ALL_SUCCEEDED
    )

    assert_rows_equal(
        seeded.statistics.read(), [NORTH_TODAY, NORTH_YESTERDAY, SOUTH_TODAY]
    )
    assert_rows_equal(
        seeded.audit.successes.read().groupBy("job_id").count(),
        [
            (job_id, 2 if job_id == INPATIENT_LOAD.job_id else 1)
            for job_id, _, _ in ALL_SUCCEEDED
        ],
    )


def test_job_is_retried_after_transient_failure(source, warehouse):
    flaky_source = FlakySource(source, "visits", failures=1)
    assert (
        nightly(flaky_source, warehouse, stop_after="outpatient_monthly_load")
        == ALL_SUCCEEDED[:1]
    )
    assert flaky_source.opened.count("visits") == 2
    assert (
        warehouse.audit.failures.read().isEmpty() and warehouse.notices.read().isEmpty()
    )


def test_failed_insert_skips_dependent_updates_but_not_replication(source, warehouse):
    flaky_source = FlakySource(source, "visits", failures=2)
    assert [status for _, status, _ in nightly(flaky_source, warehouse)] == [
        "failed",
        "skipped",
        "skipped",
        "succeeded",
    ]
    assert_rows_equal(
        warehouse.audit.failures.read().select("error_message"),
        [("ConnectionError: the source is away",)],
    )
    assert nightly(flaky_source, warehouse) == ALL_SUCCEEDED
    assert_rows_equal(warehouse.statistics.read(), [NORTH_TODAY])


def test_nightly_restart_without_as_of_matches_uninterrupted_run(
    source, folder, monkeypatch
):
    def run_at(warehouse, now, **options):
        with monkeypatch.context() as patch:
            patch.setattr(periods, "_now", lambda zone: now)
            return nightly(source, warehouse, as_of=None, **options)

    def collect_outputs(warehouse):
        tables = (
            warehouse.statistics.read(),
            warehouse.targets()[0].read("requisitions", REQUISITIONS),
        )
        return [
            collect_rows(df)
            for df in (*tables, warehouse.audit.successes.read().drop("outcome_id"))
        ]

    uninterrupted = Warehouse(folder / "unbroken")
    restarted = Warehouse(folder / "restarted")
    run_at(uninterrupted, NOW)
    run_at(restarted, NOW, stop_after="outpatient_monthly_load")
    for minutes in (1, 600):
        assert run_at(restarted, NOW + timedelta(minutes=minutes)) == ALL_SUCCEEDED
    for actual, expected in zip(
        collect_outputs(restarted), collect_outputs(uninterrupted), strict=True
    ):
        assert_rows_equal(actual, expected)

    run_at(restarted, datetime(2024, 1, 16), stop_after="outpatient_monthly_load")
    assert restarted.statistics.table.partitions() == ["2024-01-15", "2024-01-16"]


def test_reports_and_replication_use_separate_audit_logs_and_failure_notifies_once(
    source, warehouse
):
    logs = {
        "reports": warehouse.audit,
        "replication": AuditLog.in_folder(warehouse.folder / "elsewhere"),
    }
    for _ in range(2):
        nightly(
            FlakySource(source, "requisitions", failures=99),
            warehouse,
            replication_audit=logs["replication"],
        )
    assert_rows_equal(
        build_audit_trail(logs, warehouse.notices.read(), NOW),
        [
            ("reports", "outpatient_monthly_load", 1, None, None, "succeeded", None),
            ("reports", "inpatient_monthly_load", 1, None, None, "succeeded", None),
            ("reports", "inpatient_monthly_load", 2, None, None, "succeeded", None),
            (
                "reports",
                "lab_monthly_load",
                None,
                None,
                None,
                "failed",
                "export failed in lab_monthly_load",
            ),
            (
                "replication",
                "catalog_replication",
                None,
                "requisitions",
                "primary",
                "succeeded",
                None,
            ),
        ],
    )
    assert (
        "Error: ConnectionError: the source is away"
        in warehouse.notices.read().first().body
    )


def test_failure_is_audited_even_if_notification_write_fails(source, warehouse):
    warehouse.folder.write_note("notices", "a file where a folder should be")
    nightly(
        FlakySource(source, "visits", failures=99),
        warehouse,
        stop_after="outpatient_monthly_load",
    )
    assert warehouse.audit.failures.read().count() == 1


def test_rerun_logs_new_errors_and_deduplicates_equivalent_ones(warehouse):
    for error in (
        "timeout after 31 s in draft-0f3a9c1be2",
        "timeout after 32 s in draft-77aa0c94d1",
        "disk full",
    ):
        warehouse.audit.run("job", NOW).record([("load", "failed", error)])
    assert warehouse.audit.failures.read().count() == 2
