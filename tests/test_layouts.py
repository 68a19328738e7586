"""Tests for time-partitioned tables: jobs prune partitions outside their period without changing results."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    assert_rows_equal,
    physical_plan,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.functions.periods import Period, previous_month
from wardbook.jobs import landing, onboarding, replication, snapshots
from wardbook.jobs.monthly import INPATIENT_LOAD, LAB_LOAD, OUTPATIENT_LOAD
from wardbook.queries.statistics import facility_snapshot
from wardbook.schemas import REPORT_TIME_COLUMNS, REQUISITIONS, VISITS
from wardbook.sources.layouts import TimePartitionLayout
from wardbook.sources.source import ParquetSource

LAYOUTS = {
    "months": TimePartitionLayout(),
    "days": TimePartitionLayout(unit="day", keys=["day"]),
    "years and months": TimePartitionLayout(keys=["year", "month"]),
    "years, months and days": TimePartitionLayout(unit="day", keys=["y", "m", "d"]),
}


def corrupt_other_partitions(
    source: ParquetSource, table_name: str, keep_suffix: str
) -> None:
    """Corrupt the files of every partition not ending in ``keep_suffix``, so any attempt to read them fails."""
    other_files = [
        file
        for file in Path(source.path(table_name)).glob("*/*.parquet")
        if not file.parent.name.endswith(keep_suffix)
    ]
    assert other_files
    for file in other_files:
        file.write_bytes(b"not Parquet at all")


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_pruning_returns_exactly_the_partitions_overlapping_the_period(
    spark, folder, layout
):
    visits_df = table(
        spark, "visits", generate_edge_case_tables(seed=2, size=120)["visits"]
    )
    layout.write(visits_df, folder / "visits.parquet")
    source = ParquetSource(spark, folder.path, layouts={"visits": layout})
    assert source.stored("visits").columns == VISITS.names
    assert_rows_equal(source.stored("visits"), collect_rows(visits_df))

    def get_partition_start(day: date) -> date:
        return day if layout.unit == "day" else day.replace(day=1)

    dated_rows = collect_rows(visits_df.filter("entered_at IS NOT NULL"))
    for first, last in (
        ("2023-12-01", "2023-12-30"),
        ("2023-12-31", "2024-01-01"),
        ("1999-01-01", "1999-01-31"),
    ):
        period = Period(date.fromisoformat(first), date.fromisoformat(last))
        expected = [
            row
            for row in dated_rows
            if get_partition_start(period.first)
            <= get_partition_start(row[3].date())
            <= period.last
        ]
        assert_rows_equal(source.focused_on(period).checked("visits"), expected)


def test_older_months_add_no_input_files_and_plan_has_partition_filters(spark, folder):
    def get_december_input_partitions(num_months: int) -> list[str]:
        entered_at = F.expr(
            "CAST(add_months(DATE '2024-01-15', -int(id)) AS TIMESTAMP_NTZ)"
        ).alias("entered_at")
        TimePartitionLayout().write(
            spark.range(num_months).select(entered_at),
            folder / str(num_months) / "visits.parquet",
        )
        source = ParquetSource(
            spark,
            (folder / str(num_months)).path,
            layouts={"visits": TimePartitionLayout()},
        )
        december_df = source.focused_on(previous_month(NOW)).table("visits")
        assert (
            "PartitionFilters: [isnotnull(folder_date" in physical_plan(december_df)
            and december_df.count() == 1
        )
        return [Path(file).parent.name for file in december_df.inputFiles()]

    assert (
        get_december_input_partitions(3)
        == get_december_input_partitions(30)
        == ["folder_date=2023-12"]
    )


def test_prunes_only_tables_partitioned_by_the_filtered_time_column(
    spark, folder, tmp_path
):
    source = ParquetSource(
        spark, write_tables(tmp_path / "site", **generate_edge_case_tables(seed=4))
    )
    landed = landing.land(source, folder, landing.REPLICATION_LAYOUTS)
    pruned_source = landed.focused_on(previous_month(NOW), REPORT_TIME_COLUMNS)
    unpruned_tables = [
        name
        for name in landing.LANDED_TABLES
        if pruned_source.table(name).count() == source.table(name).count()
    ]
    assert unpruned_tables == [
        "facilities",
        "patients",
        "patient_profiles",
        "requisitions",
        "sync_catalog",
    ]
    assert_rows_equal(
        facility_snapshot(spark, landed.folder),
        collect_rows(facility_snapshot(spark, source.folder)),
    )


def test_monthly_jobs_read_only_the_reporting_month(spark, warehouse, tmp_path):
    october_row = {"entered_at": "2023-10-05", "required_at": "2023-10-05"}
    tables = SITE_TABLES | {
        name: [*SITE_TABLES[name], october_row] for name in REPORT_TIME_COLUMNS
    }
    source = ParquetSource(spark, write_tables(tmp_path / "site", **tables))
    landed = landing.land(source, warehouse.folder / "landed", landing.REPORT_LAYOUTS)
    for name in REPORT_TIME_COLUMNS:
        corrupt_other_partitions(landed, name, "2023-12")
    expected = collect_rows(facility_snapshot(spark, source.folder))
    for load in (OUTPATIENT_LOAD, INPATIENT_LOAD, LAB_LOAD):
        load.run(landed, warehouse, NOW)
    assert_rows_equal(warehouse.statistics.read(), expected)
    assert_rows_equal(snapshots.load_snapshot(landed, warehouse, NOW), expected)


def test_replication_prunes_other_months_and_drops_partition_column(
    spark, warehouse, tmp_path
):
    history = records("request_no entered_at", (8, "2023-08-01"), (9, "2024-01-02"))
    tables = SITE_TABLES | {
        "requisitions": SITE_TABLES["requisitions"] + history,
        "sync_catalog": SITE_TABLES["sync_catalog"][:1],
    }
    source = ParquetSource(spark, write_tables(tmp_path / "site", **tables))
    landed = landing.land(
        source, warehouse.folder / "landed", landing.REPLICATION_LAYOUTS
    )
    first_target, second_target = warehouse.targets()
    onboarding.follow_catalog(landed, landed, warehouse, second_target, "2024-01-01")
    corrupt_other_partitions(landed, "requisitions", "2024-01")
    assert [
        load.rows_written
        for load in replication.replicate(landed, warehouse, [first_target], NOW)
    ] == [2]
    assert first_target.stored_table("requisitions").schema == REQUISITIONS
    assert [
        copy.rows_copied
        for copy in onboarding.follow_catalog(
            landed, landed, warehouse, second_target, NOW
        )
    ] == [3]


def test_unparseable_partitions_are_read_and_nested_partitions_are_pruned(
    spark, folder
):
    partitions = [("n", "2023-12"), ("n", "2023-11"), ("s", "202312"), ("s", "old")]
    df = spark.createDataFrame(partitions, "region string, m string")
    df.withColumn("name", F.col("m")).write.partitionBy("region", "m").parquet(
        (folder / "beds.parquet").path
    )
    source = ParquetSource(
        spark, folder.path, layouts={"beds": TimePartitionLayout(keys=["m"])}
    )
    december_df = source.focused_on(previous_month(NOW)).stored("beds")
    assert_rows_equal(december_df.select("name"), [("2023-12",), ("202312",), ("old",)])


def test_landing_is_idempotent(spark, folder, tmp_path):
    source = ParquetSource(spark, write_tables(tmp_path / "site", **SITE_TABLES))
    files = (
        landing.land(source, folder, landing.REPORT_LAYOUTS, ["visits"])
        .stored("visits")
        .inputFiles()
    )
    assert (
        landing.land(source, folder, landing.REPORT_LAYOUTS, ["visits"])
        .stored("visits")
        .inputFiles()
        == files
    )
    with pytest.raises(ValueError, match="columns of their own"):
        TimePartitionLayout(keys=["visit_type"]).write(
            source.stored("visits"), folder / "clashing"
        )


@pytest.mark.parametrize(
    "layout",
    [TimePartitionLayout(), TimePartitionLayout(keys=["year", "month"])],
    ids=["one key", "two keys"],
)
def test_refresh_overwrites_only_affected_partitions(spark, folder, tmp_path, layout):
    def make_source(name: str, *visits: tuple) -> ParquetSource:
        tables = {
            "visits": records("visit_no entered_at", *visits),
            "facilities": [{"facility_name": name}],
        }
        return ParquetSource(spark, write_tables(tmp_path / name, **tables))

    table_names = ["visits", "facilities"]
    landed = landing.land(make_source("empty"), folder, {"visits": layout}, table_names)
    old_source = make_source(
        "old", (1, "2023-10-31"), (2, "2023-11-01"), (3, "2023-12-05"), (4, None)
    )
    landing.refresh_partitions(
        old_source, folder, Period.months("2023-01-01", "2023-12-01"), table_names
    )
    new_source = make_source(
        "new",
        (5, "2023-10-31"),
        (6, "2023-12-05"),
        (7, "2024-01-31 23:59:59"),
        (8, "2024-02-01"),
        (9, None),
    )
    landing.refresh_partitions(
        new_source, folder, Period(date(2023, 11, 30), date(2024, 1, 1)), table_names
    )
    assert_rows_equal(landed.table("visits").select("visit_no"), zip([1, 6, 7, 9]))
    assert landed.table("facilities").first().facility_name == "new"
