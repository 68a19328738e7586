"""Tests for finding source/replica differences by hierarchical range comparison and repairing only the affected data."""

import random
import uuid
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOW,
    assert_rows_equal,
    at,
    physical_plan,
    collect_rows,
    table,
    with_settings,
)
from wardbook.functions.periods import DAY
from wardbook.jobs import resync as job
from wardbook.jobs.resync import resync
from wardbook.operators import range_digests
from wardbook.operators.range_digests import RangeComparison, replicate_rows
from wardbook.schemas import REQUISITIONS
from wardbook.sources.database import Database
from wardbook.sources.tables import PublishedTable
from wardbook.sources.targets import DatabaseTarget

# Twelve days of requests at 15-minute intervals, and a replica with stale, missing, duplicate and extra rows.
SOURCE_ROWS = [
    {"request_no": n, "entered_at": at("2023-10-01") + timedelta(minutes=15 * n)}
    for n in range(12 * 96)
]
UPDATED = SOURCE_ROWS[100]
MISSING = SOURCE_ROWS[300]
DOUBLED = SOURCE_ROWS[301]
STALE = UPDATED | {"test_code": 9}
DELETED = {"request_no": 5}
REPLICA_ROWS = [row for row in SOURCE_ROWS if row not in (UPDATED, MISSING)] + [
    STALE,
    DOUBLED,
    DELETED,
]


@pytest.fixture
def source(spark):
    return table(spark, "requisitions", SOURCE_ROWS)


@pytest.fixture
def destination(spark, folder):
    replica = PublishedTable(
        folder / "requisitions", REQUISITIONS, "entry_day", "date(entered_at)"
    )
    replica.replace(table(spark, "requisitions", REPLICA_ROWS))
    return replica


def test_differences_match_full_comparison_at_any_depth(spark, monkeypatch):
    monkeypatch.setattr(range_digests, "_MAX_SCAN_RANGES", 3)
    rng = random.Random(3)
    rows = generate_edge_case_tables(seed=10)["patient_profiles"]
    # The final rows of the two sides differ only in which column is null.
    left = [*rows, {"profile_no": 1, "facility_id": None}]
    right = [
        *rng.sample(rows, len(rows) - 25),
        *rng.choices(rows, k=25),
        {"profile_no": None, "facility_id": 1},
    ]
    dfs = [table(spark, "patient_profiles", side) for side in (left, right)]
    left_counts, right_counts = (Counter(collect_rows(df)) for df in dfs)
    expected = [
        (*row, left_counts[row], right_counts[row])
        for row in left_counts | right_counts
        if left_counts[row] != right_counts[row]
    ]
    full_depth = RangeComparison(*dfs, "entered_at")
    comparisons = [
        full_depth,
        *(
            RangeComparison(*dfs, "entered_at", limit)
            for limit in (len(full_depth.levels[0].ranges), 0)
        ),
    ]
    assert [len(comparison.levels) for comparison in comparisons] == [3, 1, 0]
    for comparison in comparisons:
        assert_rows_equal(comparison.differences(), expected)


def test_each_level_scans_only_mismatched_ranges(spark, source, destination):
    comparison = RangeComparison(source, destination.read(), "entered_at")
    assert [(len(level.ranges), level.rows) for level in comparison.levels[:2]] == [
        (3, 4 * 96 + 1),
        (4, 7),
    ]
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = physical_plan(comparison.differences()).split("PushedFilters")[
            1
        ]
    assert (
        "GreaterThanOrEqual(entered_at,2023-10-04T00:00),LessThan(entered_at,2023-10-05T00:00)"
        in pushed_filters
    )
    assert [
        level.ranges for level in RangeComparison(source, source, "entered_at").levels
    ] == [[]]


def test_resync_rewrites_only_mismatched_partitions_and_is_idempotent(
    warehouse, source, destination
):
    before = destination.current().folders
    repair = resync(source, destination, warehouse, "requisitions", NOW)
    after = destination.current().folders
    assert_rows_equal(destination.read(), collect_rows(source))
    assert sorted(day for day in after if before[day] != after[day]) == [
        "2023-10-02",
        "2023-10-04",
    ]
    counts_df = repair.verified(destination).select(
        "request_no", "test_code", "copies_before", "copies_after"
    )
    assert_rows_equal(
        counts_df,
        [
            (100, None, 0, 1),
            (100, 9, 1, 0),
            (300, None, 0, 1),
            (301, None, 2, 1),
            (5, None, 1, 0),
        ],
    )

    second_repair = resync(source, destination, warehouse, "requisitions", NOW + DAY)
    assert (
        second_repair.differences.isEmpty() and destination.current().folders == after
    )
    first_message, second_message = (
        row.message
        for row in warehouse.audit.successes.read().orderBy("run_at").collect()
    )
    assert (
        "added: 2, removed: 3" in first_message
        and "added: 0, removed: 0" in second_message
    )


@pytest.mark.parametrize(
    "is_written", [False, True], ids=["before the repair", "after the repair"]
)
def test_restart_resumes_repair_without_rereading_source(
    warehouse, source, destination, is_written
):
    def failing_repair(*args, original_repair=job._repair):
        if is_written:
            original_repair(*args)
        raise ConnectionError("stopped")

    with patch.object(job, "_repair", failing_repair), pytest.raises(ConnectionError):
        resync(source, destination, warehouse, "requisitions", NOW)
    repair = resync(source.limit(0), destination, warehouse, "requisitions", NOW)
    assert (repair.rows_added, repair.rows_removed) == (2, 3)
    assert_rows_equal(destination.read(), collect_rows(source))


def test_resync_preserves_valid_target_batches_and_ignores_rows_past_cutoff(
    spark, warehouse, source
):
    target = warehouse.targets()[0].table("requisitions", REQUISITIONS)
    batches = {
        "sound": SOURCE_ROWS[:100],
        "faulty": [STALE, *SOURCE_ROWS[101:200], SOURCE_ROWS[150]],
        "late": SOURCE_ROWS[210:220],
    }
    for batch, rows in batches.items():
        target.append(table(spark, "requisitions", rows), batch)
    repair = resync(
        source,
        target,
        warehouse,
        "requisitions",
        NOW,
        until=SOURCE_ROWS[209]["entered_at"],
    )
    assert (repair.rows_added, repair.rows_removed) == (11, 2)
    assert_rows_equal(target.read(), collect_rows(source.filter("request_no < 220")))
    assert (
        {"sound", "late"} < set(target.batches())
        and "faulty" not in target.batches()
        and target.holds("faulty")
    )


def test_resync_repairs_database_table_without_primary_key(spark, warehouse):
    # These rows are already in sync but share entered_at with rows that need repair.
    in_sync_rows = [UPDATED | {"request_no": -1}, DELETED | {"request_no": -2}]
    source = table(spark, "requisitions", SOURCE_ROWS + in_sync_rows)
    database = Database(
        spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=2
    )
    database.append(
        table(spark, "requisitions", REPLICA_ROWS + in_sync_rows), "requisitions"
    )
    replica = DatabaseTarget("central", database).table("requisitions", REQUISITIONS)
    repair = resync(source, replica, warehouse, "requisitions", NOW)
    assert (repair.rows_added, repair.rows_removed) == (2, 3)
    assert_rows_equal(replica.read(), collect_rows(source))


def test_replicate_rows_splits_large_counts_across_partitions(spark):
    df = replicate_rows(
        spark.createDataFrame(
            [("a", 850_001), ("b", 0), ("c", 1)], "name string, n bigint"
        ),
        "n",
    )
    partition_counts = (
        df.selectExpr("name", "spark_partition_id() AS task")
        .groupBy("name", "task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 850_002
        and len(partition_counts) > 3
    )
