"""Tests for merges, archival and ingestion: idempotent reruns and no data loss on interruption. All rows are synthetic."""

from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOW,
    assert_rows_equal,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.jobs.intake import AdmissionIngestion, DocumentIngestion
from wardbook.jobs.maintenance import CurrentAdmissions, PatientReplica, VisitStore
from wardbook.plans.inpatient import current_records
from wardbook.sources.source import ParquetSource


def test_master_merge_repairs_replica_and_preserves_newer_edits(spark, warehouse):
    column_names = "patient_id full_name entered_at"
    master_rows = records(
        column_names,
        (1, "", "2024-01-02"),
        (2, "right", "2024-01-02"),
        (3, "stale", "2024-01-02"),
    )
    replica_rows = records(
        column_names,
        (2, "old", "2024-01-01"),
        (2, "damaged", "2024-01-02"),
        (3, "old", None),
        (3, "edited", "2024-01-03"),
        *[(4, "purged", None)] * 2,
    )
    replica = PatientReplica(warehouse)
    replica.table.replace(table(spark, "patients", replica_rows))
    for _ in range(2):
        replica.merge(table(spark, "patients", master_rows))
        merged_df = replica.table.read().select("patient_id", "full_name")
        assert_rows_equal(
            merged_df,
            [(1, None), (2, "right"), (3, "old"), (3, "edited"), (4, "purged")],
        )


def test_admission_merge_is_order_independent_and_idempotent(spark, warehouse):
    rows = generate_edge_case_tables(seed=2, size=120)["admissions"]
    current = CurrentAdmissions(warehouse)
    for batch in (rows[100:], rows[:50], [], rows[30:100], rows[:50]):
        current.merge(table(spark, "admissions", batch))
    assert_rows_equal(
        current.read(),
        collect_rows(
            current_records(table(spark, "admissions", rows)).filter("is_valid = 1")
        ),
    )


def test_cancelled_stay_is_restored_only_by_newer_record(spark, warehouse):
    current = CurrentAdmissions(warehouse)

    def merge_and_count_stays(entered_at, is_valid):
        current.merge(
            table(
                spark,
                "admissions",
                [{"admission_no": 1, "entered_at": entered_at, "is_valid": is_valid}],
            )
        )
        return current.read().count()

    updates = [
        ("2023-11-01", 1),
        ("2023-12-20", 0),
        ("2023-12-10", 1),
        ("2024-01-05", 1),
    ]
    assert [merge_and_count_stays(*update) for update in updates] == [1, 0, 0, 1]


LIVE = [
    (1, "2023-12-05", 1),
    (1, "2023-12-05", 1),
    (None, "2023-12-06", 1),
    (2, "2024-01-01", 1),
    (3, None, 1),
]
ARCHIVED = [
    (1, "2023-11-30", 2),
    (None, "2023-12-06", 2),
    (2, "2023-12-07", 2),
    (9, "2023-08-01", 2),
]
EXPECTED_LIVE = [(2, 1), (3, 1)]
EXPECTED_ARCHIVED = [(1, 1), (1, 1), (None, 1), (None, 2), (2, 2), (9, 2)]


def visits(spark, rows):
    return table(spark, "visits", records("visit_no entered_at visit_type", *rows))


@pytest.fixture
def store(spark, warehouse):
    store = VisitStore(warehouse)
    store.live.replace(visits(spark, LIVE))
    store.archive.replace(visits(spark, ARCHIVED))
    return store


def assert_visits(warehouse, expected_live, expected_archived):
    store = VisitStore(warehouse)
    assert_rows_equal(store.live.read().select("visit_no", "visit_type"), expected_live)
    assert_rows_equal(
        store.archive.read().select("visit_no", "visit_type"), expected_archived
    )


def test_archival_replaces_archived_copies_without_rewriting_other_months(
    store, warehouse
):
    for _ in range(2):
        store.archive_before("2024-01-01")
        assert_visits(warehouse, EXPECTED_LIVE, EXPECTED_ARCHIVED)
    assert (
        len(list(Path(store.archive.folder.path).glob("*/entry_month=2023-08-01"))) == 1
    )


@pytest.mark.parametrize(
    "late_arrivals", [[], [(None, "2023-12-06", 1), (7, "2023-10-01", 4)]]
)
def test_archival_interrupted_between_writes_recovers_without_loss_or_duplicates(
    spark, store, warehouse, monkeypatch, late_arrivals
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(store.live, "rewrite", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        store.archive_before("2024-01-01")

    restarted_store = VisitStore(warehouse)
    if late_arrivals:
        restarted_store.live.rewrite(
            lambda live_df: live_df.unionByName(visits(spark, late_arrivals))
        )
    restarted_store.archive_before("2024-01-01")
    assert_visits(
        warehouse,
        EXPECTED_LIVE,
        EXPECTED_ARCHIVED
        + [(visit_no, visit_type) for visit_no, _, visit_type in late_arrivals],
    )


def test_staged_records_are_loaded_or_quarantined_once(spark, warehouse):
    valid_line = "1,2,3,4,2,16.0,1,2023-12-01 08:00:00,note"
    lines = records(
        "file_id line_no line_text",
        (1, 1, valid_line),
        (1, 2, valid_line),
        (1, 3, "cut,off"),
        (1, 4, valid_line),
    )
    ingestion = DocumentIngestion(warehouse)
    for batch in (lines[:3], lines, lines):
        ingestion.load(table(spark, "staged_lines", batch))
    assert_rows_equal(
        ingestion.documents.read().select("line_no", "profile_type"), [(2, 16), (4, 16)]
    )
    assert_rows_equal(ingestion.quarantine.read(), [(1, 3, "bad_shape", "cut,off")])


def test_validation_keeps_clean_records_and_quarantines_invalid_ones(
    spark, warehouse, tmp_path
):
    admissions = records(
        "admission_no facility_id patient_id entered_at admitted_at discharged_at is_valid",
        (1, 1, 1, "2024-01-15", "2024-01-15", None, 0),
        (2, 9, None, None, "2033-01-01", "2024-01-01", 2),
    )
    source = ParquetSource(
        spark, write_tables(tmp_path / "source", admissions=admissions, facilities=[{}])
    )
    ingestion = AdmissionIngestion(warehouse)
    ingestion.validate(source, NOW)
    problems = [
        "missing_key",
        "unknown_facility",
        "missing_time",
        "future_time",
        "negative_stay",
        "bad_flag",
    ]
    assert_rows_equal(ingestion.clean.read().select("admission_no"), [(1,)])
    assert_rows_equal(
        ingestion.quarantine.read().select("admission_no", "problems"), [(2, problems)]
    )


def test_audit_log_deduplicates_redelivered_outcomes(spark, warehouse):
    outcomes = records(
        "outcome_id job_id task_id run_at status",
        *(
            (outcome_id, "job", "load", NOW, status)
            for outcome_id, status in enumerate(["succeeded", "failed"] * 2)
        ),
    )
    for batch in (outcomes[:2] * 2, outcomes):
        warehouse.audit.add_successes(table(spark, "task_outcomes", batch))
        warehouse.audit.add_failures(table(spark, "task_outcomes", batch))
    assert_rows_equal(
        warehouse.audit.successes.read().select("outcome_id"), [(0,), (2,)]
    )
    assert_rows_equal(
        warehouse.audit.failures.read().select("outcome_id", "error_message"),
        [(1, "None"), (3, "None")],
    )
