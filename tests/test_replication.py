"""Batch replication and catch-up. The patients are made up for the tests."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    UnreliableTarget,
    assert_rows_equal,
    at,
    records,
    table,
    write_tables,
)
from wardbook.jobs import replication
from wardbook.jobs.audit import AuditedRun
from wardbook.jobs.catch_up import CatchUpReplicator
from wardbook.jobs.onboarding import follow_catalog
from wardbook.jobs.warehouse import Warehouse
from wardbook.queries.replication import catalog_validation
from wardbook.schemas import PATIENTS, REPLICATED_TABLES, VISITS
from wardbook.sources.source import ParquetSource
from wardbook.sources.targets import FolderTarget

PEOPLE = records(
    "patient_id health_card full_name entered_at",
    (1, "1", "too old", "2024-01-14 23:49:59.999999"),
    (2, "2", "", "2024-01-14 23:50:00"),
    (3, "3", " a ", "2024-01-14 23:55:00.123456"),
    (4, "18446744073709551617", 'b, "c"\nd', "2024-01-15 00:00:00"),
    (5, "5", "too new", "2024-01-15 00:00:00.000001"),
    (6, "6", "undated", None),
)
# In the destination schema, full_name maps to "address" and address maps to "street".
DESTINATION_COLUMNS = [
    "id",
    "site",
    "card",
    "address",
    "born",
    "street",
    *PATIENTS.names[6:],
]
EXPECTED_ROWS = [
    (Decimal(2), None, at("2024-01-14 23:50:00")),
    (Decimal(3), " a ", at("2024-01-14 23:55:00.123456")),
    (Decimal(2**64 + 1), 'b, "c"\nd', NOW),
]
CATALOG = records(
    "table_name column_names scope_id",
    ("patients", DESTINATION_COLUMNS, 100),
    ("patients", DESTINATION_COLUMNS, 100),
    ("patients", ["id"], 205),
    ("visits", VISITS.names, 100),
    ("admissions", ["too", "short"], 100),
    ("../visits", VISITS.names, 100),
)


@pytest.fixture
def source(spark, tmp_path):
    return ParquetSource(
        spark, write_tables(tmp_path / "source", patients=PEOPLE, sync_catalog=CATALOG)
    )


def read_replicated_patients(spark, target):
    return spark.read.parquet((target.folder / "patients").path).select(
        "card", "address", "entered_at"
    )


def summary(loads):
    return [
        (load.table_name, load.target, load.status, load.rows_written, load.rows_held)
        for load in loads
    ]


def test_replication_is_idempotent_and_continues_past_invalid_entries(
    spark, source, warehouse
):
    targets = warehouse.targets()
    first_loads = replication.replicate(source, warehouse, targets, NOW)
    rerun_loads = replication.replicate(source, warehouse, targets, NOW)

    other_results = [
        ("visits", "skipped", 0, 0),
        ("admissions", "failed", 0, 0),
        ("../visits", "failed", 0, 0),
    ]
    for loads, patients_result in [
        (first_loads, ("patients", "succeeded", 3, 3)),
        (rerun_loads, ("patients", "skipped", 0, 3)),
    ]:
        expected = [
            (name, target.name, *rest)
            for name, *rest in [patients_result, *other_results]
            for target in targets
        ]
        assert_rows_equal(summary(loads), expected)
    for target in targets:
        assert_rows_equal(read_replicated_patients(spark, target), EXPECTED_ROWS)
    assert_rows_equal(
        warehouse.audit.successes.read().select("facility_id", "facility_name"),
        [(None, None)] * 2,
    )
    errors = [
        (f"the catalog entry cannot be used: {verdict}",)
        for verdict in ("wrong_length", "bad_name")
    ]
    assert_rows_equal(
        warehouse.audit.failures.read().select("error_message"), errors * 2
    )


def test_retry_loads_staged_batch_into_recovered_target(
    spark, source, warehouse, tmp_path
):
    targets = [
        warehouse.targets()[0],
        UnreliableTarget("secondary", warehouse.folder / "far"),
    ]
    first_loads = replication.replicate_table(
        source, warehouse, targets, "patients", NOW, column_names=DESTINATION_COLUMNS
    )
    assert summary(first_loads) == [
        ("patients", "primary", "succeeded", 3, 3),
        ("patients", "secondary", "failed", 0, 0),
    ]

    targets[1].is_down = False
    missing_source = ParquetSource(spark, tmp_path / "nowhere")
    retry_loads = replication.replicate_table(
        missing_source,
        warehouse,
        targets,
        "patients",
        NOW,
        column_names=DESTINATION_COLUMNS,
    )
    assert summary(retry_loads) == [
        ("patients", "primary", "skipped", 0, 3),
        ("patients", "secondary", "succeeded", 3, 3),
    ]
    for target in targets:
        assert_rows_equal(read_replicated_patients(spark, target), EXPECTED_ROWS)
    assert warehouse.audit.successes.read().count() == 2
    failures_df = warehouse.audit.failures.read().select(
        "task_id", "error_message", "retry_count"
    )
    assert_rows_equal(
        failures_df,
        [("load_secondary:patients", "ConnectionError: secondary is down", 1)],
    )


def test_two_sites_can_load_one_target_with_same_run_timestamp(source, folder):
    central_target = FolderTarget("central", folder / "central")
    for site in ("north", "south", "north"):
        replication.replicate_table(
            source, Warehouse(folder / site), [central_target], "patients", NOW
        )
    assert central_target.read("patients", PATIENTS).count() == 2 * len(EXPECTED_ROWS)


def test_unwritable_target_does_not_affect_other_targets(source, warehouse):
    warehouse.folder.write_note("blocked", "a file where a folder should be")
    targets = [
        FolderTarget("blocked", warehouse.folder / "blocked"),
        warehouse.targets()[0],
    ]
    loads = replication.replicate_table(source, warehouse, targets, "patients", NOW)
    assert [load.status for load in loads] == ["failed", "succeeded"]


def test_allowlist_supports_arbitrary_tables_and_column_names(
    spark, warehouse, tmp_path
):
    catalog_rows = records(
        "table_name column_names scope_id",
        ("beds", ["batch", "null"], 100),
        ("wards", ["ward"], 100),
    )
    source = ParquetSource(
        spark, write_tables(tmp_path / "source", sync_catalog=catalog_rows)
    )
    pq.write_table(pa.table({"bed no": [7], "entered_at": [NOW]}), source.path("beds"))
    target = warehouse.targets()[0]
    beds_load, wards_load = replication.replicate(
        source, warehouse, [target], NOW, tables=["beds", "wards"]
    )
    assert (beds_load.status, wards_load.status) == (
        "succeeded",
        "failed",
    ) and "PATH_NOT_FOUND" in wards_load.error
    assert_rows_equal(
        spark.read.parquet((target.folder / "beds").path).select("batch", "null"),
        [(7, NOW)],
    )


def test_staging_is_isolated_per_run_and_skips_tables_without_recent_rows(
    source, warehouse
):
    daily_changes = replication.extract_changes(
        source, warehouse, NOW, timedelta(days=1)
    )
    recent_changes = replication.extract_changes(source, warehouse, NOW)
    assert {name: df.count() for name, df in daily_changes.items()} == {"patients": 4}
    assert recent_changes["patients"].schema == PATIENTS
    assert_rows_equal(
        recent_changes["patients"].select("full_name"),
        [("",), (" a ",), ('b, "c"\nd',)],
    )
    staged_names = {
        path.name for path in Path(warehouse.folder.path, "staging").rglob("*")
    }
    assert staged_names & set(REPLICATED_TABLES) == {"patients"}


def test_initial_load_copies_full_history_once(source, warehouse):
    target = warehouse.targets()[0]
    entries = replication.resolve_catalog_entries(source)
    for status in ("succeeded", "skipped"):
        loads = {
            load.table_name: load
            for load in replication.load_history(entries, warehouse, target, NOW)
        }
        assert (loads["patients"].status, loads["patients"].rows_held) == (
            status,
            len(PEOPLE),
        )
        assert (
            loads["admissions"].status == "failed"
            and not (target.folder / "admissions").exists()
        )


def test_catch_up_copies_late_rows_and_recovers_from_interrupt_after_write(
    spark, warehouse, monkeypatch
):
    visits_df = table(
        spark,
        "visits",
        records(
            "visit_no entered_at received_at",
            (1, None, None),
            (2, "2024-01-01", None),
            (3, "2023-07-01", "2024-01-01 00:00:00.000001"),
            (3, "2023-07-01", "2024-01-01 00:00:00.000001"),
            (4, "2033-01-01", "2024-01-10"),
            (5, "2023-07-01", "2024-01-16"),
        ),
    )

    def run_catch_up(as_of):
        CatchUpReplicator(warehouse, "visits", VISITS).run(visits_df, as_of)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    run_catch_up("2024-01-01")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AuditedRun, "record", raise_interrupt)
        run_catch_up("2024-01-02")
    for as_of in ("2024-01-02", NOW, NOW):
        run_catch_up(as_of)

    replicator = CatchUpReplicator(warehouse, "visits", VISITS)
    first_run_at = at("2024-01-01")
    second_run_at = at("2024-01-02")
    assert replicator.position() == NOW
    copied_df = replicator.destination.read().select("visit_no", "copied_at")
    assert_rows_equal(
        copied_df,
        [
            (1, first_run_at),
            (2, first_run_at),
            (3, second_run_at),
            (3, second_run_at),
            (4, NOW),
        ],
    )
    assert_rows_equal(
        warehouse.audit.successes.read().select("run_at"),
        [(first_run_at,), (second_run_at,), (NOW,)],
    )


def test_recovered_target_receives_all_missed_catch_up_batches(spark, warehouse):
    patients_df = table(spark, "patients", PEOPLE)
    replicator = CatchUpReplicator(warehouse, "patients", PATIENTS)
    target = UnreliableTarget("far", warehouse.folder / "far")
    for as_of in ("2024-01-14 23:50", NOW):
        replicator.run(patients_df, as_of)
        assert [
            load.status for load in replicator.forward(target, DESTINATION_COLUMNS)
        ] == ["failed"]

    target.is_down = False
    assert [
        load.rows_written for load in replicator.forward(target, DESTINATION_COLUMNS)
    ] == [3, 2]
    assert replicator.forward(target, DESTINATION_COLUMNS) == []
    backfilled_rows = [
        (Decimal(1), "too old", at("2024-01-14 23:49:59.999999")),
        (Decimal(6), "undated", None),
    ]
    assert_rows_equal(
        read_replicated_patients(spark, target), EXPECTED_ROWS + backfilled_rows
    )


def test_replicates_table_listed_in_separate_catalog_source(
    spark, source, warehouse, tmp_path
):
    catalog_rows = records(
        "table_name column_names scope_id", ("beds", ["bed", "since"], 100)
    )
    catalog_source = ParquetSource(
        spark, write_tables(tmp_path / "elsewhere", sync_catalog=catalog_rows)
    )
    pq.write_table(pa.table({"bed_no": [7], "entered_at": [NOW]}), source.path("beds"))
    loads = replication.replicate(
        source, warehouse, warehouse.targets()[:1], NOW, catalog_source=catalog_source
    )
    assert summary(loads) == [("beds", "primary", "succeeded", 1, 1)]


def test_catalog_validation_detects_added_source_column(spark, source):
    visits_table = pq.read_table(source.path("visits"))
    pq.write_table(
        visits_table.append_column("room", visits_table["visit_no"]),
        source.path("visits"),
    )
    verdicts = {
        row.table_name: row.verdict
        for row in catalog_validation(spark, source.folder).collect()
    }
    assert (verdicts["visits"], verdicts["patients"]) == ("wrong_length", "ok")


def test_full_then_incremental_loads_have_no_gaps_or_overlaps(spark, source, warehouse):
    target = UnreliableTarget("far", warehouse.folder / "far")

    def run_sync(as_of, is_down=False):
        target.is_down = is_down
        results = {
            result.table_name: result
            for result in follow_catalog(source, source, warehouse, target, as_of)
        }
        assert results["admissions"].status == results["../visits"].status == "failed"
        return (
            results["patients"].status,
            results["patients"].rows_copied,
            results["patients"].rows_held,
        )

    assert (
        run_sync("2024-01-14 23:50")
        == run_sync("2024-01-14 23:50")
        == ("initial", 3, 3)
    )
    assert run_sync("2024-01-14 23:56", is_down=True) == ("failed", 0, 3)
    assert run_sync(NOW) == ("incremental", 2, 5)
    assert run_sync("2024-01-14 23:50") == ("incremental", 0, 5)
    assert_rows_equal(
        spark.read.parquet((target.folder / "patients").path).select("id"),
        [(1,), (2,), (3,), (4,), (6,)],
    )
