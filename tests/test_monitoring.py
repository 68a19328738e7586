"""Tests for the facility network's monitoring queries, using hand-computed expected results."""

from datetime import timedelta

from tests.cases import SITE_TABLES
from tests.support import NOW, assert_rows_equal, at, records, table, write_tables
from wardbook.functions.periods import year_month
from wardbook.plans import catalog, outcomes, quality, stays
from wardbook.queries.statistics import statistics_drift
from wardbook.queries.stays import midnight_bed_census, peak_bed_occupancy


def test_peak_occupancy_includes_patients_admitted_in_earlier_months(spark):
    admissions = records(
        "facility_id admission_no admitted_at discharged_at",
        (1, 1, "2023-09-20", None),
        (1, 2, "2023-09-25", "2023-11-03"),
        (1, 3, "2023-09-26", "2023-11-01"),
        (1, 4, "2023-12-10 08:00", "2023-12-10 09:00"),
        (2, 1, "2023-10-05", "2023-10-06"),
    )
    assert_rows_equal(
        stays.compute_peak_occupancy(table(spark, "admissions", admissions), NOW),
        [
            (1, 2023, 9, 3, at("2023-09-26")),
            (1, 2023, 10, 3, at("2023-10-01")),
            (1, 2023, 11, 2, at("2023-11-01")),
            (1, 2023, 12, 2, at("2023-12-10 08:00")),
            (1, 2024, 1, 1, at("2024-01-01")),
            (2, 2023, 10, 1, at("2023-10-05")),
        ],
    )


def test_peak_occupancy_is_never_below_midnight_census(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    census_df = midnight_bed_census(spark, data_dir).select(
        "*", *year_month("census_date")
    )
    joined_df = census_df.join(
        peak_bed_occupancy(spark, data_dir), ["facility_id", "year", "month"], "left"
    )
    assert joined_df.filter("inpatients > coalesce(peak_inpatients, 0)").isEmpty()


def test_closing_record_in_admitting_department_is_not_a_transfer(spark):
    admissions = records(
        "admission_no dept_code entered_at",
        (1, 116, "2023-12-01"),
        (1, 104, "2023-12-02"),
        (1, 116, "2023-12-03"),
        (1, 120, "2023-12-04"),
        (2, 116, "2023-12-01"),
        (2, 104, "2023-12-02"),
        (2, 104, "2023-12-02"),
        (3, 116, "2023-12-01"),
    )
    transfers_df = stays.count_department_transfers(
        table(spark, "admissions", admissions)
    )
    assert_rows_equal(transfers_df, [(1, 116, 104, 2), (1, 104, 120, 1)])


def test_feed_gaps_starting_before_period_are_reported(spark):
    visits = records(
        "facility_id entered_at",
        (1, "2023-01-01"),
        (1, "2023-06-30"),
        (2, "2023-06-30"),
        (2, "2024-01-14"),
        (3, "2024-01-10 12:00"),
        (3, "2024-01-13 12:00"),
        (3, "2033-01-01"),
    )
    assert_rows_equal(
        quality.find_feed_gaps(
            {"visits": table(spark, "visits", visits)}, "2023-07-01", NOW
        ),
        [
            ("visits", 1, at("2023-06-30"), None, 199.0),
            ("visits", 2, at("2023-06-30"), at("2024-01-14"), 198.0),
            ("visits", 3, at("2024-01-10 12:00"), at("2024-01-13 12:00"), 3.0),
        ],
    )


def test_stored_statistics_without_source_visits_are_reported_as_drift(spark, tmp_path):
    measures = "new_visits returning_visits total_visits rx_visits admissions discharges summaries lab_requests"
    stored_stats = records(
        f"facility_id year month snapshot_date {measures} samples_collected reports_generated",
        (1, 2023, 12, "2024-01-14", 2, 2, 5, 3, 4, 4, 2, 3, 2, None),
        (3, 2023, 12, "2024-01-14", 8, *[None] * 9),
        (3, 2023, 11, "2023-12-14", 9, *[None] * 9),
    )
    assert_rows_equal(
        statistics_drift(
            spark,
            write_tables(tmp_path, **SITE_TABLES | {"facility_stats": stored_stats}),
        ).drop("year", "month"),
        [
            (1, "total_visits", 5, 4),
            (1, "reports_generated", None, 2),
            (3, "new_visits", 8, None),
        ],
    )


def test_row_is_late_only_when_delay_exceeds_lookback(spark):
    received_times = [
        "2024-01-01 00:10:00",
        "2024-01-01 00:10:00.000001",
        "2024-01-03",
        None,
    ]
    visits_df = table(
        spark,
        "visits",
        [
            {"entered_at": "2024-01-01", "received_at": received_at}
            for received_at in received_times
        ],
    )
    coverage_df = catalog.lookback_coverage(
        visits_df, [timedelta(minutes=10), timedelta(days=1)]
    )
    assert_rows_equal(coverage_df, [(1, 10, 2, 4, 0.5), (1, 1440, 1, 4, 0.25)])


def test_only_unresolved_failures_trigger_alerts(spark):
    attempts = records(
        "outcome_id run_id status error_message",
        (1, 1, "failed", "first try"),
        (2, 1, "succeeded", None),
        (3, 2, "failed", "disk full"),
        (3, 2, "failed", "disk full"),
    )
    common_fields = {
        "job_id": "lab_monthly",
        "task_id": "load",
        "run_at": NOW,
        "retry_count": 1,
    }
    expected_body = "The run of 2024-01-15 00:00:00 needs attention.\nFacility: 1\nRetries: 1\nError: disk full"
    alerts_df = outcomes.open_alerts(
        table(spark, "task_outcomes", [common_fields | attempt for attempt in attempts])
    )
    assert_rows_equal(
        alerts_df, [(3, 2, "load", "load failed in lab_monthly", expected_body)]
    )
