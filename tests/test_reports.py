"""Tests for the three monthly reports and the snapshot, using hand-calculated expected results."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.awkward import generate_edge_case_tables
from tests.cases import (
    ADMISSIONS,
    ARCHIVED_VISITS,
    FACILITIES,
    LIVE_VISITS,
    PROFILES,
    REQUISITIONS,
    SITE_TABLES,
)
from tests.support import NOW, assert_rows_equal, records, collect_rows, table
from wardbook.functions.periods import Period
from wardbook.plans import inpatient, lab, outpatient, snapshot


@pytest.fixture(scope="module")
def site(spark):
    return {
        name: table(spark, name, SITE_TABLES[name]) for name in snapshot.SNAPSHOT_INPUTS
    }


def outpatient_report(spark, live, archived, **options):
    tables = (
        table(spark, "visits", live),
        table(spark, "visits", archived),
        table(spark, "facilities", FACILITIES),
    )
    return outpatient.monthly_report(*tables, NOW, **options)


def inpatient_report(
    spark, admissions=ADMISSIONS, profiles=PROFILES, facilities=FACILITIES, **options
):
    tables = {
        "admissions": admissions,
        "patient_profiles": profiles,
        "facilities": facilities,
    }
    return inpatient.monthly_report(
        *(table(spark, *item) for item in tables.items()), NOW, **options
    )


def test_outpatient_report_excludes_last_day_by_default(spark):
    assert_rows_equal(
        outpatient_report(spark, LIVE_VISITS, ARCHIVED_VISITS),
        [(1, "North", 2, 2, 4, 3, 12, 2023)],
    )
    full_month_df = outpatient_report(
        spark, LIVE_VISITS, ARCHIVED_VISITS, include_last_day=True
    )
    assert_rows_equal(full_month_df, [(1, "North", 3, 2, 5, 4, 12, 2023)])


def test_visits_with_null_reg_flag_produce_zero_counts(spark):
    null_flag_rows = records(
        "entered_at reg_flag confirm_status", ("2023-12-05", None, 2)
    )
    assert_rows_equal(
        outpatient_report(spark, null_flag_rows, []),
        [(1, "North", 0, 0, 0, 0, 12, 2023)],
    )


codes = st.sampled_from([None, 0, 1, 1, 1, 2, 3])
visits = st.fixed_dictionaries(
    dict.fromkeys(
        ["facility_id", "is_valid", "visit_type", "reg_flag", "confirm_status"], codes
    )
    | {"entered_at": st.datetimes(datetime(2023, 11, 28), datetime(2024, 1, 2))}
)


@given(st.lists(visits, min_size=30, max_size=60), st.integers(0, 30))
def test_archiving_visits_does_not_change_metrics(spark, rows, num_archived):
    report = outpatient_report(spark, rows, []).collect()
    assert_rows_equal(
        outpatient_report(spark, rows[num_archived:], rows[:num_archived]), report
    )
    assert all(
        row.rx_visits <= row.total_visits == row.new_visits + row.returning_visits
        for row in report
    )


def test_inpatient_report_applies_per_metric_counting_rules(spark):
    unknown_facility = (12, 2023, 2, None, 1, 1, 1, 100)
    assert collect_rows(inpatient_report(spark)) == [
        (12, 2023, 1, "North", 4, 4, 2, 50),
        unknown_facility,
    ]
    full_month_df = inpatient_report(spark, include_last_day=True)
    assert collect_rows(full_month_df) == [
        (12, 2023, 1, "North", 5, 5, 2, 40),
        unknown_facility,
    ]


@given(st.integers(0, 1000))
def test_duplicate_records_double_only_discharge_count(spark, seed):
    tables = generate_edge_case_tables(seed, size=150)
    admissions = tables["admissions"]
    profiles = tables["patient_profiles"]
    baseline = collect_rows(
        inpatient_report(spark, admissions, profiles).drop("summary_percent")
    )
    doubled_df = inpatient_report(spark, admissions * 2, profiles * 2).drop(
        "summary_percent"
    )
    assert all(summaries <= discharges for *_, discharges, summaries in baseline)
    assert_rows_equal(
        doubled_df,
        [(*row, 2 * discharges, summaries) for *row, discharges, summaries in baseline],
    )


def test_inpatient_report_is_ordered_by_month_number(spark):
    stays = records(
        "admission_no patient_id entered_at admitted_at discharged_at",
        *(
            (number, 1, "2023-12-10", day, day)
            for number, day in enumerate(["2023-12-09", "2024-01-02", "2023-11-20"])
        ),
    )
    report = inpatient_report(spark, stays, stays)
    assert [(row.month, row.year) for row in report.collect()] == [
        (1, 2024),
        (11, 2023),
        (12, 2023),
    ]


def test_inpatient_report_fails_on_duplicate_facility_only_if_reported(spark):
    assert (
        len(
            inpatient_report(
                spark, facilities=[*FACILITIES, {"facility_id": 3}]
            ).collect()
        )
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="facility_id 1 more than once"):
        inpatient_report(spark, facilities=[*FACILITIES, {"facility_id": 1}]).collect()


@pytest.mark.parametrize(
    ("facility_ids", "reported"), [([2], [2]), ([1, 2, 7], [1, 2]), ([], [])]
)
def test_reports_filter_by_facility_ids(spark, facility_ids, reported):
    assert [
        row.facility_id
        for row in inpatient_report(spark, facility_ids=facility_ids).collect()
    ] == reported


def test_lab_report_counts_stages_independently_over_full_month(spark):
    report = lab.monthly_report(
        table(spark, "requisitions", REQUISITIONS),
        table(spark, "facilities", FACILITIES),
        NOW,
    )
    assert_rows_equal(report, [(3, 2, 2, 1, "North")])


def test_duplicate_facility_master_rows_double_lab_counts(spark):
    facilities = table(spark, "facilities", FACILITIES * 2)
    report = lab.monthly_report(
        table(spark, "requisitions", REQUISITIONS), facilities, NOW
    )
    assert_rows_equal(report, [(6, 4, 4, 1, "North")])


def test_snapshot_joins_all_three_reports(spark, site):
    visits_and_stays = (1, "North", 2, 2, 4, 3, 12, 2023, 4, 4, 2)
    assert_rows_equal(
        snapshot.build_daily_snapshot(site, NOW),
        [(*visits_and_stays, 3, 2, 2, NOW.date())],
    )
    without_lab = site | {"requisitions": table(spark, "requisitions")}
    assert_rows_equal(
        snapshot.build_daily_snapshot(without_lab, NOW),
        [(*visits_and_stays, None, None, None, NOW.date())],
    )


def test_month_end_snapshots_match_daily_snapshots_including_last_day(site):
    days = [date(2023, 12, 1), date(2024, 1, 1)]
    daily_rows = [
        row
        for day in days
        for row in collect_rows(
            snapshot.build_daily_snapshot(site, day, include_last_day=True)
        )
    ]
    assert len(daily_rows) == 2
    assert_rows_equal(
        snapshot.build_month_end_snapshots(
            site, Period.months("2023-11-15", "2023-12-15")
        ),
        daily_rows,
    )
