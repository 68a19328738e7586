"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from tests.support import physical_plan, table
from wardbook.plans.cohorts import candidate_summaries
from wardbook.queries import get_named_queries

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, data_root):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)

    def explain_query(name, **options):
        return physical_plan(
            QUERIES[name](spark, str(data_root / "sf0.001"), **options)
        )

    yield explain_query
    for key in settings:
        spark.conf.unset(key)


def scans(plan, table_name):
    scan_lines = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]
    assert scan_lines
    return scan_lines


@pytest.mark.parametrize(
    ("name", "table_name", "column"),
    [
        ("outpatient_monthly", "visits", "entered_at"),
        ("outpatient_monthly", "visits_archive", "entered_at"),
        ("inpatient_monthly_report", "admissions", "entered_at"),
        ("lab_monthly", "requisitions", "required_at"),
        ("facility_snapshot", "admissions", "entered_at"),
        ("facility_snapshot", "requisitions", "required_at"),
    ],
)
def test_month_and_facility_filters_are_pushed_down(plan_of, name, table_name, column):
    for scan in scans(plan_of(name, facility_ids=[5, 6]), table_name):
        pushed_filters = scan.split("PushedFilters")[1]
        assert (
            f"GreaterThanOrEqual({column},2023-12-01" in pushed_filters
            and f"LessThan({column}," in pushed_filters
        )
        assert "In(facility_id" in pushed_filters


def test_lookback_filter_is_pushed_down(plan_of):
    (scan,) = scans(plan_of("recent_requisitions"), "requisitions")
    assert "GreaterThanOrEqual(entered_at,2024-01-14T23:50)" in scan


def test_reports_prune_note_column(plan_of):
    for scan in scans(plan_of("facility_snapshot"), "patient_profiles"):
        assert (
            "note" not in scan.split("ReadSchema")[1]
            and "EqualTo(profile_type,16)" in scan
        )


@pytest.mark.parametrize(
    "name",
    [
        "outpatient_monthly",
        "inpatient_monthly_report",
        "lab_monthly",
        "facility_snapshot",
    ],
)
def test_reports_aggregate_before_shuffle_without_forcing_broadcast(plan_of, name):
    plan = plan_of(name)
    assert "Broadcast" not in plan
    for stage in plan.split("Exchange ")[1:]:
        if re.search(
            r"/(visits|admissions|requisitions|patient_profiles)\.parquet", stage
        ):
            assert "Aggregate" in stage.splitlines()[1]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("live_archive_overlap", 1),
        ("polling_gap_report", 1),
        ("load_count_reconciliation", 1),
        ("lab_backlog_aging", 1),
        ("readmission_rate", 3),
        ("care_episodes", 1),
        ("repeat_lab_tests", 2),
        ("registration_flag_check", 2),
        ("visit_before_admission", 2),
        ("inpatient_lab_usage", 2),
    ],
)
def test_temporal_queries_avoid_joins_and_limit_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert "Join" not in plan and "SinglePartition" not in plan
    assert plan.count("Exchange ") <= shuffles


@pytest.mark.parametrize("name", ["catalog_tables", "catalog_columns"])
def test_catalog_queries_scan_only_sync_catalog(plan_of, name):
    assert (
        plan_of(name).count("FileScan")
        == len(scans(plan_of(name), "sync_catalog"))
        == 1
    )


def test_lab_turnaround_scans_requisitions_once(plan_of):
    assert len(scans(plan_of("approx_lab_turnaround"), "requisitions")) == 1


def test_unmatched_summaries_are_filtered_before_shuffle(spark):
    admissions = [
        {"admission_no": i, "patient_id": 7, "discharged_at": "2023-12-05"}
        for i in range(50)
    ]
    summary_df = table(spark, "patient_profiles", [{"patient_id": 7}]).drop(
        "admission_no"
    )
    history_df = summary_df.selectExpr(
        "*", "explode(sequence(0L, 200000L)) AS admission_no"
    )
    candidates_df = candidate_summaries(
        table(spark, "admissions", admissions), history_df
    )
    assert candidates_df.count() == 50 and "SortMergeJoin" not in physical_plan(
        candidates_df
    )
