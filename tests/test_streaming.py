"""Tests that each streaming job matches its batch equivalent, even after a failure and micro-batch replay."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    UnreliableTarget,
    arrow_table,
    assert_rows_equal,
    at,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.jobs.intake import DocumentIngestion
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import outcomes
from wardbook.sources.source import ParquetSource
from wardbook.streaming import feeds, indicators, stays


class Inbox(ParquetSource):
    def deliver(self, written_at=None, **tables):
        for name, rows in tables.items():
            folder = Path(self.path(name))
            folder.mkdir(parents=True, exist_ok=True)
            temp_file = folder / "_arriving"
            pq.write_table(arrow_table(name, rows), temp_file)
            if written_at is not None:
                os.utime(temp_file, (written_at, written_at))
            temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def results(inbox, folder):
    """Return a runner that collects a job's output after each input batch.

    The last batch is written, fails before its checkpoint commit, and is replayed.
    """

    def run(job_factory, *batches):
        outputs = []
        for tables in batches:
            inbox.deliver(**tables)
            if tables is batches[-1]:
                fail_after_writing(job_factory(inbox, Warehouse(folder)))
            job = job_factory(inbox, Warehouse(folder))
            job.drain()
            outputs.append(collect_rows(job.read()))
        return outputs

    return run


def fail_after_writing(job):
    original_apply = job.apply

    def apply_then_fail(changes, batch):
        original_apply(changes, batch)
        raise RuntimeError("the machine was lost")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="the machine was lost"):
        job.drain()


@pytest.fixture
def masters(spark, tmp_path):
    return ParquetSource(
        spark, write_tables(tmp_path / "masters", facilities=[{"facility_name": ""}])
    )


def test_outpatient_indicators_include_late_visits_from_both_tables(results, masters):
    december_visit = {"entered_at": "2023-12-05", "confirm_status": 2}
    excluded = [
        {"entered_at": "2023-12-31"},
        {"entered_at": None},
        december_visit | {"facility_id": 2},
    ]
    first, second = results(
        lambda inbox, warehouse: indicators.OutpatientIndicators(
            inbox, warehouse, masters
        ),
        {
            "visits": [
                december_visit,
                {"entered_at": "2033-01-01", "reg_flag": None},
                *excluded,
            ],
            "visits_archive": [],
        },
        {"visits_archive": [december_visit, december_visit | {"reg_flag": 0}]},
    )
    assert_rows_equal(
        first, [(1, "", 2023, 12, 1, 0, 1, 1), (1, "", 2033, 1, 0, 0, 0, 0)]
    )
    assert_rows_equal(
        second, [(1, "", 2023, 12, 2, 1, 3, 3), (1, "", 2033, 1, 0, 0, 0, 0)]
    )


def test_lab_indicators_count_duplicate_rows_but_not_replayed_batches(results, masters):
    july_request = {
        "request_no": 1,
        "required_at": "2023-07-31",
        "validated_at": "2023-08-01",
    }
    first, second = results(
        lambda inbox, warehouse: indicators.LabIndicators(inbox, warehouse, masters),
        {"requisitions": [july_request]},
        {
            "requisitions": [
                july_request,
                {"required_at": "2023-08-01", "collected_at": "2023-08-01"},
            ]
        },
    )
    assert_rows_equal(first, [(1, "", 2023, 7, 1, 0, 1)])
    assert_rows_equal(second, [(1, "", 2023, 7, 2, 0, 2), (1, "", 2023, 8, 0, 1, 0)])


def test_admissions_are_deduplicated_across_restarts(results):
    columns = "dept_code admission_no admitted_at"
    first, second = results(
        indicators.DailyAdmissions,
        {
            "admissions": records(
                columns, (None, 1, "2023-07-01 08:00"), (None, 1, "2023-07-01 09:00")
            )
        },
        {
            "admissions": records(
                columns,
                (None, 1, "2023-07-01 10:00"),
                (7, 1, "2023-07-01"),
                (7, 2, None),
            )
        },
    )
    day = at("2023-07-01").date()
    assert (first, second) == ([(1, day, 1)], [(1, day, 2)])


def test_occupancy_uses_latest_record_regardless_of_arrival_order(results):
    columns = "admission_no dept_code entered_at admitted_at discharged_at is_valid"
    early, late = "2023-12-01", "2023-12-09"
    admitted = [(number, number, early, early, None, 1) for number in (1, 2, 3, 4)]
    transfer = (1, None, late, early, None, 1)
    discharge = (2, 2, late, early, late, 1)
    cancellation = (3, 3, late, early, None, 0)
    first, second = results(
        stays.Occupancy,
        {"admissions": records(columns, admitted[0], admitted[1], cancellation)},
        {"admissions": records(columns, transfer, discharge, admitted[2], admitted[3])},
    )
    assert_rows_equal(first, [(1, 1, 1, at(early)), (1, 2, 1, at(early))])
    assert_rows_equal(second, [(1, None, 1, at(early)), (1, 4, 1, at(early))])


def test_discharges_match_summaries_regardless_of_arrival_order(results):
    def make_stay(admission_no, **overrides):
        return {
            "admission_no": admission_no,
            "patient_id": 5,
            "discharged_at": "2023-12-09 10:00",
            **overrides,
        }

    first, second = results(
        stays.SummaryMatching,
        {
            "admissions": [make_stay(1), make_stay(3)],
            "patient_profiles": [make_stay(2, entered_at="2023-07-01"), make_stay(4)],
        },
        {
            "admissions": [make_stay(2), make_stay(1)],
            "patient_profiles": [make_stay(1), make_stay(3, profile_status=1)],
        },
    )
    day = at("2023-12-09").date()
    july = at("2023-07-01")
    assert_rows_equal(first, [(1, 1, 5, day, False, None), (1, 3, 5, day, False, None)])
    assert_rows_equal(
        second,
        [
            (1, 1, 5, day, True, None),
            (1, 2, 5, day, True, july),
            (1, 3, 5, day, False, None),
        ],
    )


def test_far_future_event_time_does_not_close_windows(results):
    empty_tables = dict.fromkeys(feeds.ChangeMonitor.tables, [])
    _, second = results(
        feeds.ChangeMonitor,
        empty_tables
        | {
            "visits": [{"entered_at": "2033-01-01"}, {"entered_at": "2023-03-12 02:30"}]
        },
        {
            "visits": [{"entered_at": "2023-03-12 02:39:59.999999", "is_valid": None}],
            "requisitions": [{"entered_at": "2023-03-12 02:40"}, {}],
        },
    )
    expected = [
        ("visits", "2033-01-01", 1, 0),
        ("visits", "2023-03-12 02:30", 2, 1),
        ("requisitions", "2023-03-12 02:40", 1, 0),
    ]
    assert_rows_equal(
        second,
        [(name, at(start), total, invalid) for name, start, total, invalid in expected],
    )


def test_streaming_ingestion_matches_batch_load(spark, results, folder):
    lines = generate_edge_case_tables(seed=4, size=115)["staged_lines"]
    _, file_stats = results(
        feeds.StagedIngest, {"staged_lines": lines[40:]}, {"staged_lines": lines[:40]}
    )
    batch_ingestion = DocumentIngestion(Warehouse(folder / "batch"))
    batch_ingestion.load(table(spark, "staged_lines", lines))
    stream_ingestion = DocumentIngestion(Warehouse(folder))
    assert_rows_equal(
        stream_ingestion.documents.read(),
        collect_rows(batch_ingestion.documents.read()),
    )
    assert_rows_equal(
        stream_ingestion.quarantine.read(),
        collect_rows(batch_ingestion.quarantine.read()),
    )
    assert sorted(
        (file_id, loaded + rejected) for file_id, loaded, rejected, _ in file_stats
    ) == [(0, 56), (1, 56), (2, 0)]


def test_each_outcome_is_routed_exactly_once(spark, results, folder):
    outcome_rows = generate_edge_case_tables(seed=5, size=80)["task_outcomes"]
    _, daily_counts = results(
        feeds.AuditRouting,
        {"task_outcomes": outcome_rows[:60]},
        {"task_outcomes": outcome_rows[30:]},
    )
    outcomes_df = table(spark, "task_outcomes", outcome_rows)
    audit = Warehouse(folder).audit
    assert_rows_equal(
        audit.successes.read(), collect_rows(outcomes.success_rows(outcomes_df))
    )
    assert_rows_equal(
        audit.failures.read(), collect_rows(outcomes.failure_rows(outcomes_df))
    )
    assert sum(sum(row[2:]) for row in daily_counts) == 80


def test_replication_fails_on_unavailable_target_and_replays_only_to_that_target(
    inbox, warehouse
):
    remote_target = UnreliableTarget("far", warehouse.folder / "far")

    def make_job():
        return feeds.ReplicationJob(
            inbox,
            warehouse,
            [warehouse.targets()[0], remote_target],
            "patient_profiles",
        )

    inbox.deliver(patient_profiles=[{"note": ""}, {"note": ""}])
    with pytest.raises(StreamingQueryException, match="far is down"):
        make_job().drain()
    assert_rows_equal(
        make_job().read().select("target", "note"), [("primary", None)] * 2
    )

    remote_target.is_down = False
    inbox.deliver(patient_profiles=[{"note": " "}])
    make_job().drain()
    expected = [
        (target, note) for target in ("primary", "far") for note in (None, None, " ")
    ]
    assert_rows_equal(make_job().read().select("target", "note"), expected)
    assert (
        warehouse.audit.successes.read().count(),
        warehouse.audit.failures.read().count(),
    ) == (4, 1)


def test_running_stream_processes_files_regardless_of_age(inbox, warehouse):
    job = feeds.ReplicationJob(
        inbox,
        warehouse,
        warehouse.targets()[:1],
        "facilities",
        ["a", "b", "c", "d", "e"],
    )
    inbox.deliver(facilities=[{"facility_id": 1}])
    query = job.start(every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        inbox.deliver(
            written_at=time.time() - timedelta(days=90).total_seconds(),
            facilities=[{"facility_id": 2}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read().select("a"), [(1,), (2,)])


def test_late_summary_appends_one_row_until_compaction(inbox, warehouse):
    job = stays.SummaryMatching(inbox, warehouse)
    job.batches_per_compaction = 3

    def ingest_and_count_stored_rows(**tables):
        inbox.deliver(**tables)
        job.drain()
        return job.table.read().count()

    discharges = [
        {"admission_no": number, "patient_id": 7, "discharged_at": "2023-12-05"}
        for number in range(40)
    ]
    assert (
        ingest_and_count_stored_rows(admissions=discharges, patient_profiles=[]) == 40
    )
    initial_files = set(job.table.read().inputFiles())
    assert (
        ingest_and_count_stored_rows(
            patient_profiles=[{"admission_no": 1, "patient_id": 7}]
        )
        == 41
    )
    assert (
        initial_files < set(job.table.read().inputFiles()) and job.read().count() == 40
    )
    assert (
        ingest_and_count_stored_rows(
            patient_profiles=[{"admission_no": 2, "patient_id": 7}]
        )
        == 40
    )
    assert_rows_equal(
        job.read().filter("has_summary").select("admission_no"), [(1,), (2,)]
    )
