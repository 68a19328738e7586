"""Test that the reporting store matches the standard report, scanning one month of admissions and shuffling no profiles."""

import re
import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    as_if_large,
    assert_rows_equal,
    physical_plan,
    collect_rows,
    table,
)
from wardbook.jobs.reporting_store import ReportingStore, superseded
from wardbook.plans import inpatient
from wardbook.sources.folders import Folder

TABLE_NAMES = ("admissions", "patient_profiles", "facilities")


def make_dataframes(spark, rows_by_table):
    return [table(spark, name, rows_by_table[name]) for name in TABLE_NAMES]


def get_file_mtimes(store: ReportingStore) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(store.folder.path).glob("load=*/**/*.parquet")
    }


def get_semi_join_subplans(plan: str) -> list[str]:
    """Return the text of the subtree rooted at each left semi join in a physical plan."""
    lines = plan.splitlines()
    depths = [re.search(r"[A-Z]", line).start() for line in lines] + [0]
    starts = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    ends = [
        next(
            end for end in range(start + 1, len(depths)) if depths[end] <= depths[start]
        )
        for start in starts
    ]
    return [
        "\n".join(lines[start:end]) for start, end in zip(starts, ends, strict=True)
    ]


def test_report_uses_shuffle_free_bucketed_join_and_partition_pruning(spark, warehouse):
    admissions_df, profiles_df, facilities_df = make_dataframes(spark, SITE_TABLES)
    store = ReportingStore(warehouse, buckets=3)
    other_months_df = table(spark, "admissions", [{"entered_at": "2023-11-30"}, {}])
    store.load("records", admissions_df.union(other_months_df), profiles_df.limit(0))
    store.load("documents", admissions_df.limit(0), profiles_df)
    other_month_files = [
        file
        for file in get_file_mtimes(store)
        if re.search("entry_month=(?!2023-12)", str(file))
    ]
    for file in other_month_files:
        # Corrupt the file so that the report fails if it reads it.
        file.write_bytes(b"not Parquet at all")

    report_df = store.report(facilities_df, NOW)
    (subplan,) = get_semi_join_subplans(physical_plan(report_df))
    assert (
        len(other_month_files) == 2
        and "Exchange" not in subplan
        and subplan.count("Bucketed: true") == 2
    )
    assert collect_rows(report_df) == [
        (12, 2023, 1, "North", 4, 4, 2, 50),
        (12, 2023, 2, None, 1, 1, 1, 100),
    ]


def test_report_matches_standard_report_when_rows_are_split_across_loads(
    spark, warehouse
):
    admissions_df, profiles_df, facilities_df = make_dataframes(
        spark, generate_edge_case_tables(seed=7)
    )
    store = ReportingStore(warehouse, buckets=2)
    for load_id in range(2):
        store.load(
            str(load_id),
            *(
                df.filter(f"pmod(hash(*), 2) = {load_id}")
                for df in (admissions_df, profiles_df)
            ),
        )
    assert_rows_equal(store.read(store.admissions), collect_rows(admissions_df))
    assert_rows_equal(store.read(store.profiles), collect_rows(profiles_df))
    for report_args in (("2023-12-15",), ("2024-01-15", [1, 2], True), ("2020-01-01",)):
        expected = collect_rows(
            inpatient.monthly_report(
                admissions_df, profiles_df, facilities_df, *report_args
            )
        )
        assert collect_rows(store.report(facilities_df, *report_args)) == expected and (
            expected or report_args == ("2020-01-01",)
        )


def test_load_is_idempotent_and_store_reopens_from_files_alone(spark, warehouse):
    admissions_df, profiles_df, facilities_df = make_dataframes(spark, SITE_TABLES)
    store = ReportingStore(warehouse, buckets=2)
    assert store.report(facilities_df, NOW).isEmpty()
    store.load("first", admissions_df, profiles_df)
    original_mtimes = get_file_mtimes(store)
    expected = collect_rows(store.report(facilities_df, NOW))
    for catalog_table in spark.catalog.listTables(pattern="wardbook_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    reopened_store = ReportingStore(warehouse, buckets=5)
    reopened_store.load("first", admissions_df, profiles_df)
    with pytest.raises(Exception, match="made-up failure"):
        reopened_store.load(
            "broken",
            admissions_df,
            profiles_df.filter("raise_error('made-up failure') IS NULL"),
        )
    assert (
        reopened_store.admissions.buckets == 2
        and reopened_store.loads() == ["first"]
        and get_file_mtimes(reopened_store) == original_mtimes
    )
    assert collect_rows(reopened_store.report(facilities_df, NOW)) == expected
    assert (
        warehouse.audit.successes.read().count(),
        warehouse.audit.failures.read().count(),
    ) == (1, 1)


def test_hot_admission_keys_are_spread_across_buckets_and_still_join(
    spark, warehouse, small_hot_keys
):
    def make_rows(admission_no: int, count: int) -> list[dict]:
        timestamps = dict.fromkeys(
            ("entered_at", "admitted_at", "discharged_at"), "2023-12-05"
        )
        base_row = timestamps | {"admission_no": admission_no, "patient_id": 1}
        return [base_row | {"dept_code": i, "profile_no": i} for i in range(count)]

    # Admission 1 is a hot key in admissions, 2 in patient_profiles, and 3 in both.
    non_skewed_rows = [
        row for admission_no in range(10, 110) for row in make_rows(admission_no, 1)
    ]
    rows_by_table = {
        "admissions": make_rows(1, 200)
        + make_rows(2, 2)
        + make_rows(3, 200)
        + non_skewed_rows,
        "patient_profiles": make_rows(1, 1)
        + make_rows(2, 200)
        + make_rows(3, 200)
        + non_skewed_rows[:50],
    }
    admissions_df, profiles_df, facilities_df = make_dataframes(
        spark, SITE_TABLES | rows_by_table
    )
    store = ReportingStore(warehouse, buckets=4)
    store.load("all", admissions_df, profiles_df)
    rows_per_bucket = Counter()
    for file in get_file_mtimes(store):
        rows_per_bucket[re.search(r"_(\d{5})\.", file.name)[1]] += pq.read_metadata(
            file
        ).num_rows
    assert (
        len(rows_per_bucket) == 4
        and max(rows_per_bucket.values()) < 0.3 * rows_per_bucket.total()
    )

    report_df = store.report(facilities_df, NOW)
    # In each of the first two join subplans, the profiles side appears after the admissions scan.
    for subplan in get_semi_join_subplans(physical_plan(report_df))[:2]:
        assert "Exchange" not in subplan[subplan.index("FileScan") :]
    assert collect_rows(report_df) == [(12, 2023, 1, "North", 502, 502, 452, 90)]


def test_compaction_preserves_data_and_layout_and_superseded_files_can_be_deleted(
    spark, warehouse
):
    admissions_df, profiles_df, facilities_df = make_dataframes(spark, SITE_TABLES)
    store = ReportingStore(warehouse, buckets=2)
    closed_month_df = table(spark, "admissions", [{"entered_at": "2023-10-01"}])
    for load_name, batch_df in (
        ("first", admissions_df.union(closed_month_df)),
        ("second", admissions_df),
        ("third", admissions_df),
    ):
        store.load(load_name, batch_df, profiles_df)
    original_mtimes = get_file_mtimes(store)
    in_flight_report_df = store.report(facilities_df, NOW)
    expected = [(12, 2023, 1, "North", 4, 12, 2, 17), (12, 2023, 2, None, 1, 3, 1, 33)]

    with patch.object(
        Folder, "write_note", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        store.compact(NOW)
    assert (
        superseded(warehouse) == []
        and warehouse.audit.failures.read().first().task_id == "compact"
    )
    assert store.compact() == len(superseded(warehouse)) > 0 and store.compact() == 0
    assert (
        get_file_mtimes(store) == original_mtimes
        and collect_rows(in_flight_report_df) == expected
    )

    for path in superseded(warehouse):
        shutil.rmtree(path)
    store.load("second", admissions_df, profiles_df)
    assert [file.parts[-3] for file in get_file_mtimes(store)] == [
        "entry_month=2023-10-01"
    ] and superseded(warehouse) == []
    assert (
        max(
            Counter(
                file.parent for file in Path(store.folder.path).rglob("*.parquet")
            ).values()
        )
        <= 2
    )
    assert_rows_equal(
        store.read(store.admissions),
        3 * collect_rows(admissions_df) + collect_rows(closed_month_df),
    )
    assert_rows_equal(store.read(store.profiles), 3 * collect_rows(profiles_df))
    report_df = store.report(facilities_df, NOW)
    (subplan,) = get_semi_join_subplans(physical_plan(report_df))
    assert "Exchange" not in subplan and collect_rows(report_df) == expected


def test_compaction_rebalances_cross_load_skew_and_recompacts_its_output(
    spark, warehouse
):
    profile_rows = [
        {"admission_no": 1, "patient_id": 1, "profile_no": i} for i in range(100)
    ]
    admissions_df = table(spark, "admissions")
    profiles_df = table(spark, "patient_profiles", profile_rows)
    store = ReportingStore(warehouse, buckets=4)
    for load_names in (("first", "second"), ("third",)):
        for load_name in load_names:
            store.load(load_name, admissions_df, profiles_df)
        with as_if_large(spark), patch.object(Folder, "size", return_value=1):
            assert store.compact() == 2
    rows_per_bucket = [
        pq.read_metadata(file).num_rows
        for file in Path(store.folder.path).glob("merge=*2/**/*.parquet")
    ]
    assert (
        len(get_file_mtimes(store)) == 3
        and len(rows_per_bucket) == 4
        and max(rows_per_bucket) < 0.4 * sum(rows_per_bucket)
    )
    assert_rows_equal(store.read(store.profiles), 3 * collect_rows(profiles_df))
