"""Tests for merging stored bitmaps into exact distinct counts."""

from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, records, collect_rows, write_tables
from wardbook.functions.periods import Period
from wardbook.jobs.contacts import ContactSummaries
from wardbook.operators import bitmaps
from wardbook.schemas import BIGINT, INT, columns
from wardbook.sources.local import from_rows
from wardbook.sources.source import ParquetSource

BOUNDARY_IDS = [None, 0, -1, 63, 64, -64, -65, 2**32, 2**63 - 1, -(2**63)]
IDS = (
    st.sampled_from(BOUNDARY_IDS)
    | st.integers(-200, 200)
    | st.integers(-(2**63), 2**63 - 1)
)


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]), st.integers(0, 1), st.integers(1, 3), IDS
        ),
        min_size=60,
    )
)
def test_daily_bitmap_rollup_matches_python_set_counts(spark, rows):
    rows += [(1, kind, 1, value) for value in BOUNDARY_IDS for kind in (0, 1)]
    df = from_rows(spark, rows, columns(site=INT, kind=INT, day=INT, id=BIGINT))
    daily_bitmaps = bitmaps.to_bitmaps(df, ["site", "kind", "day"], "id")
    merged_bitmaps = bitmaps.merge_bitmaps(
        daily_bitmaps, ["site"], {"a": "kind = 0", "b": "kind = 1"}
    )
    actual = bitmaps.rollup_counts(
        merged_bitmaps,
        {"site": ["site"], "all": []},
        {"either": "a | b", "both": "a & b", "only": "a & ~b"},
    )

    def compute_counts(group_rows: list[tuple]) -> tuple:
        a, b = (
            {row[3] for row in group_rows if row[1] == kind} - {None} for kind in (0, 1)
        )
        return (
            len(a | b),
            len(a & b),
            len(a - b),
            sum(row[3] is None for row in group_rows),
        )

    per_site = [
        ("site", site, *compute_counts([row for row in rows if row[0] == site]))
        for site in {row[0] for row in rows}
    ]
    assert_rows_equal(actual, [*per_site, ("all", None, *compute_counts(rows))])


def test_consecutive_ids_are_packed_into_shared_bitmaps(spark):
    assert collect_rows(
        bitmaps.to_bitmaps(spark.range(-6_400, 6_400), [], "id").groupBy("bits").count()
    ) == [(-1, 200)]


def test_summarise_overwrites_only_requested_day_partitions(spark, warehouse, tmp_path):
    def make_source(name: str, *visits: tuple) -> ParquetSource:
        tables = {
            "visits": records("patient_id entered_at", *visits),
            "admissions": records("patient_id admitted_at", (-7, "2023-11-30")),
            "requisitions": records(
                "patient_id required_at",
                (-7, "2023-12-09"),
                (None, "2023-12-09"),
                (8, None),
            ),
        }
        return ParquetSource(spark, write_tables(tmp_path / name, **tables))

    def get_network_counts(period: Period | None = None) -> tuple:
        return tuple(
            summaries.patients_served(period).filter("level = 'network'").first()
        )[4:]

    summaries = ContactSummaries(warehouse)
    summaries.summarise(
        make_source(
            "first",
            (-7, "2023-12-01"),
            (2, "2023-12-02"),
            (3, "2023-12-03"),
            (-7, "2023-12-03"),
        )
    )
    assert get_network_counts() == (3, 1, 1, 3, 1, 1)
    partitions_before = summaries.table.current().folders

    # The first day's visit is also missing from this source, but that day is not reprocessed.
    updated_source = make_source("later", (4, "2023-12-03"), (None, "2023-12-03"))
    for _ in range(2):
        summaries.summarise(
            updated_source, Period(date(2023, 12, 2), date(2023, 12, 3))
        )
    assert get_network_counts() == (2, 1, 1, 2, 1, 2)
    assert get_network_counts(Period.months("2023-12-01", "2023-12-01")) == (
        2,
        0,
        1,
        2,
        0,
        2,
    )
    replaced_partitions = dict(
        partitions_before.items() - summaries.table.current().folders.items()
    )
    assert sorted(replaced_partitions) == ["2023-12-02", "2023-12-03"]


def test_turnover_classifies_new_retained_returned_and_lapsed_patients(
    spark, warehouse, tmp_path
):
    months_by_patient = {
        -1: (8, 9, 12),
        2: (8, 11, 12),
        2**40: (9, 9),
        4: (12,),
        None: (7, 10),
    }
    visits = [
        (patient, f"2023-{month:02d}-30")
        for patient, months in months_by_patient.items()
        for month in months
    ]
    other_facility_rows = records(
        "facility_id patient_id required_at", (2, 2, "2023-12-31"), (2, 5, "2024-01-01")
    )
    source_dir = write_tables(
        tmp_path / "site",
        visits=records("patient_id entered_at", *visits),
        requisitions=other_facility_rows,
    )
    summaries = ContactSummaries(warehouse)
    summaries.summarise(ParquetSource(spark, source_dir))
    expected = [
        (1, 2023, 8, 2, 2, 0, 0, 0),
        (1, 2023, 9, 2, 1, 1, 0, 1),
        (1, 2023, 10, 0, 0, 0, 0, 2),
        (1, 2023, 11, 1, 0, 0, 1, 0),
        (1, 2023, 12, 3, 1, 1, 1, 0),
        (2, 2023, 12, 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(summaries.turnover("2024-01-15"), expected)
