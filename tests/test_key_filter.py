"""Tests for KeyFilter: no false negatives, bounded broadcast size and a stable false positive rate as keys grow."""

import re

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    table,
    with_settings,
    write_tables,
)
from wardbook.operators.key_filter import MAX_READS, KeyFilter, semi_join
from wardbook.plans.cohorts import STAY_KEYS
from wardbook.queries import get_named_queries

SHARD_BYTES = 200_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_false_positive_rate_stays_low_as_key_count_grows_100x(spark):
    false_positive_rates = []
    for key_count in (10_000, 100_000, 1_000_000):
        keys_df = spark.range(key_count).selectExpr("2 * id AS key")
        unmatched_df = spark.range(200_000).selectExpr(
            f"2 * (id * 7919 % {key_count}) + 1 AS key"
        )
        key_filter = KeyFilter(keys_df, ["key"], SHARD_BYTES, shards_per_scan=8)
        passed_counts = dict(
            key_filter.passing(keys_df.union(unmatched_df))
            .selectExpr("key % 2 AS odd")
            .groupBy("odd")
            .count()
            .collect()
        )
        assert passed_counts[0] == key_count
        assert (
            max(len(shard) for scan in key_filter.scans for shard in scan.shards)
            * 9
            * 8
            < SHARD_BYTES
        )
        false_positive_rates.append(passed_counts.get(1, 0) / 200_000)
    assert max(false_positive_rates) < 0.003


def test_each_scan_pushes_down_its_key_range(spark, folder):
    spark.range(40_000).toDF("key").write.parquet(folder.path)
    df = spark.read.parquet(folder.path)
    key_filter = KeyFilter(
        df.filter("key % 4 = 0"), ["key"], shard_bytes=7_000, shards_per_scan=2
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = [
            physical_plan(df.filter(key_filter.within(scan.bounds)))
            for scan in key_filter.scans
        ]
    bounds = [
        [int(bound) for bound in re.findall(r"OrEqual\(key,(\d+)\)", plan)]
        for plan in plans
    ]
    assert len(bounds) == 4 and [
        key for low, high in bounds for key in range(low, high + 1)
    ] == list(range(39_997))


def test_handles_skewed_leading_key_and_bigint_limits(spark):
    leading_key_sql = f"CASE id % 10 WHEN 0 THEN {-(2**63) + 1} - 1 WHEN 1 THEN {2**63 - 1} WHEN 2 THEN NULL ELSE 7 END AS a"
    df = spark.range(6_000).selectExpr(
        leading_key_sql, "if(id = 5, NULL, string(id)) AS b", "id"
    )
    keys_df = df.filter("id % 3 = 0")
    key_filter = KeyFilter(
        keys_df.union(keys_df), ["a", "b"], shard_bytes=1_200, shards_per_scan=2
    )
    passed_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in key_filter.divided(df)
    )
    expected = {row_id for row_id in range(0, 6_000, 3) if row_id % 10 != 2}
    assert len(key_filter.scans) > 2 and len(passed_ids) == len(set(passed_ids))
    assert expected <= set(passed_ids) and len(passed_ids) < len(expected) + 30
    assert sorted(passed_ids + rejected_ids) == list(range(6_000))


def test_scans_exceed_max_reads_only_for_sorted_input(spark):
    key_filter = KeyFilter(
        spark.range(0, 6_000, 10), ["id"], shard_bytes=230, shards_per_scan=1
    )
    sorted_df = spark.range(6_000, numPartitions=4)
    unsorted_df = sorted_df.selectExpr("id * 7919 % 6000 AS id")
    assert (
        len(key_filter.scans) > MAX_READS
        and 600 <= key_filter.passing(sorted_df).count() < 630
    )
    assert [split_df.count() for split_df in key_filter.divided(unsorted_df)] == [
        6_000,
        0,
    ]


def test_empty_filter_rejects_all_rows_and_key_types_must_match(spark):
    empty_filter = KeyFilter(spark.range(0), ["id"], SHARD_BYTES)
    assert (
        empty_filter.passing(spark.range(9)).isEmpty()
        and empty_filter.divided(spark.range(9))[1].count() == 9
    )
    with pytest.raises(TypeError, match="same types"):
        KeyFilter(
            spark.range(9).selectExpr("int(id) AS id"), ["id"], SHARD_BYTES
        ).passing(spark.range(9))


@pytest.mark.parametrize(
    "threshold", ["10m", "400", "-1"], ids=["keys fit", "filter", "no broadcast"]
)
def test_semi_join_is_exact_for_every_strategy(spark, threshold):
    tables = generate_edge_case_tables(seed=5)
    documents_df, stays_df = (
        table(spark, name, tables[name]) for name in ("patient_profiles", "admissions")
    )
    join_keys = {tuple(row[key] for key in STAY_KEYS) for row in tables["admissions"]}
    expected = [
        row
        for row in collect_rows(documents_df)
        if None not in row[1:4] and row[1:4] in join_keys
    ]
    with with_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert_rows_equal(semi_join(documents_df, stays_df, STAY_KEYS), expected)


@pytest.mark.parametrize(
    "name",
    ["inpatient_monthly_report", "live_archive_overlap", "inpatient_lab_history"],
)
def test_query_results_are_unchanged_when_keys_exceed_broadcast_threshold(
    spark, tmp_path, name
):
    query = get_named_queries()[name]
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=6))
    expected = collect_rows(query(spark, data_dir))
    with with_settings(spark, {BROADCAST_THRESHOLD_KEY: "500"}):
        filtered_df = query(spark, data_dir)
        assert "_word0" in physical_plan(filtered_df)
        assert_rows_equal(filtered_df, expected)
