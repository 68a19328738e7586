"""Tests that incrementally maintained statistics match a full recomputation."""

import random
import shutil
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables
from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    assert_rows_equal,
    collect_rows,
    connect_duckdb,
    table,
    write_tables,
)
from wardbook.functions.periods import DAY
from wardbook.jobs.upkeep import Change, StatisticsUpkeep, superseded
from wardbook.plans import deltas
from wardbook.queries.statistics_sql import FACILITY_SNAPSHOT
from wardbook.schemas import ACTIVITY_TABLES, INPATIENT_MEASURES
from wardbook.sources.folders import Folder
from wardbook.sources.merges import MergeSnapshot
from wardbook.sources.source import ParquetSource


def change(spark, table_name: str, removed=(), added=()) -> dict[str, Change]:
    return {
        table_name: Change(
            table(spark, table_name, removed), table(spark, table_name, added)
        )
    }


@pytest.fixture
def upkeep(spark, warehouse, tmp_path) -> StatisticsUpkeep:
    """Initialise statistics from the hand-calculated test site, then empty its source tables."""
    statistics = StatisticsUpkeep(
        warehouse, table(spark, "facilities", SITE_TABLES["facilities"]), NOW
    )
    statistics.start(
        ParquetSource(spark, write_tables(tmp_path / "site", **SITE_TABLES))
    )
    write_tables(tmp_path / "site")
    return statistics


def read_inpatient_measures(statistics: StatisticsUpkeep) -> list[tuple]:
    return collect_rows(
        statistics.warehouse.statistics.read()
        .orderBy("snapshot_date")
        .select(INPATIENT_MEASURES)
    )


def test_random_inserts_updates_and_deletes_match_full_recomputation(
    spark, warehouse, tmp_path
):
    rng = random.Random(1)
    row_pool = generate_edge_case_tables(seed=9)
    current_tables = {name: [] for name in ACTIVITY_TABLES}
    statistics = StatisticsUpkeep(
        warehouse, table(spark, "facilities", row_pool["facilities"]), NOW
    )
    for batch_id, (delete_fraction, insert_count) in enumerate(
        [(0, 400), (0.3, 100), (0.8, 0)]
    ):
        changes = {}
        for name, rows in current_tables.items():
            rng.shuffle(rows)
            removed = rows[: int(delete_fraction * len(rows))]
            added = rng.choices(row_pool[name], k=insert_count)
            for row, sampled_row in zip(
                removed[::3], rng.choices(row_pool[name], k=len(removed))
            ):
                added.append(
                    row | {(column := rng.choice(list(row))): sampled_row[column]}
                )
            rows[: len(removed)] = added
            changes |= change(spark, name, removed, added)
        statistics.apply(str(batch_id), changes)
        reference_db = connect_duckdb(
            write_tables(
                tmp_path / str(batch_id),
                **current_tables,
                facilities=row_pool["facilities"],
            )
        )
        assert_rows_equal(
            warehouse.statistics.read(), reference_db.sql(FACILITY_SNAPSHOT).fetchall()
        )
        assert warehouse.statistics.read().filter("summaries > 0").count()


def test_distinct_tuple_is_counted_until_last_row_or_document_is_deleted(spark, upkeep):
    admission = SITE_TABLES["admissions"][0]
    summary = SITE_TABLES["patient_profiles"][0]
    assert read_inpatient_measures(upkeep) == [(4, 4, 2)]
    upkeep.apply(
        "a",
        change(spark, "admissions", [admission])
        | change(spark, "patient_profiles", [summary]),
    )
    assert read_inpatient_measures(upkeep) == [(4, 3, 2)]
    upkeep.apply(
        "b", change(spark, "patient_profiles", [summary], [summary | {"is_valid": 0}])
    )
    assert read_inpatient_measures(upkeep) == [(None, None, None)]
    upkeep.apply(
        "c",
        change(spark, "visits", SITE_TABLES["visits"] + SITE_TABLES["visits_archive"]),
    )
    assert read_inpatient_measures(upkeep) == []


def test_batch_replay_is_idempotent_and_earlier_snapshots_are_preserved(
    spark, warehouse, upkeep
):
    deletion = change(spark, "admissions", SITE_TABLES["admissions"][2:3])
    next_day_job = StatisticsUpkeep(warehouse, upkeep.facilities, NOW + DAY)
    next_day_job.apply("a", deletion)
    version = warehouse.statistics.table.current()
    for job in (next_day_job, upkeep):
        job.apply("a", deletion)
    assert (
        warehouse.statistics.table.current() == version
        and warehouse.audit.successes.read().count() == 2
    )
    assert read_inpatient_measures(upkeep) == [(4, 4, 2), (3, 3, 1)]


@pytest.mark.parametrize(
    ("step", "next_batch"), [("_settle", "another"), ("_publish", "stopped")]
)
def test_next_run_completes_interrupted_batch(
    spark, warehouse, upkeep, step, next_batch
):
    with patch.object(
        StatisticsUpkeep, step, side_effect=ConnectionError("stopped")
    ), pytest.raises(ConnectionError):
        upkeep.apply(
            "stopped", change(spark, "admissions", SITE_TABLES["admissions"][2:3])
        )
    assert (
        read_inpatient_measures(upkeep) == [(4, 4, 2)]
        and warehouse.audit.failures.read().count() == 1
    )
    StatisticsUpkeep(warehouse, upkeep.facilities, NOW).apply(next_batch, {})
    assert read_inpatient_measures(upkeep) == [(3, 3, 1)]


def test_state_read_is_pruned_to_shard_and_page_of_changed_admission(spark, upkeep):
    sparse_admissions = [
        SITE_TABLES["admissions"][0] | {"admission_no": number}
        for number in (10_000, 11_000, 20_000, 30_000, 40_000)
    ]
    upkeep.apply("a", change(spark, "admissions", added=sparse_admissions))
    with patch.object(
        deltas, "distinct_changes", wraps=deltas.distinct_changes
    ) as distinct_changes_spy:
        upkeep.apply("b", change(spark, "admissions", sparse_admissions[:1]))
    state_df, _ = distinct_changes_spy.call_args.args
    assert len(state_df.inputFiles()) == 1 and {
        row.admission_no for row in state_df.collect()
    } == {10_000}
    assert read_inpatient_measures(upkeep) == [(8, 8, 2)]


def test_compaction_preserves_statistics_and_drops_retracted_rows(spark, upkeep):
    retained, retracted = (
        SITE_TABLES["admissions"][0] | {"admission_no": number}
        for number in (10_000, 10_001)
    )
    upkeep.max_folders = 2
    with patch.object(
        Folder, "size", lambda folder: 100 if folder.path.endswith("start") else 1
    ):
        upkeep.apply(
            "a", change(spark, "admissions", added=[retained, retained, retracted])
        )
        upkeep.apply("b", change(spark, "admissions", [retracted]))
        with patch.object(
            deltas, "distinct_changes", wraps=deltas.distinct_changes
        ) as distinct_changes_spy:
            upkeep.apply("c", change(spark, "admissions", [retained]))
    state_df, _ = distinct_changes_spy.call_args.args
    assert len(state_df.inputFiles()) == 1 and {
        row.admission_no for row in state_df.collect()
    } == {10_000}
    assert MergeSnapshot(upkeep.folder).replaced == {
        "batch=a",
        "batch=b",
        "batch=c",
        "merge=000001",
    }

    assert len(superseded(upkeep.warehouse)) == 8
    for path in superseded(upkeep.warehouse):
        shutil.rmtree(path)
    next_day_job = StatisticsUpkeep(upkeep.warehouse, upkeep.facilities, NOW + DAY)
    next_day_job.apply(
        "a", change(spark, "admissions", added=[retained, retained, retracted])
    )
    assert read_inpatient_measures(upkeep) == [(5, 5, 2)] * 2
