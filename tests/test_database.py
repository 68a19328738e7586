"""Tests for JDBC reads and writes against an embedded Derby database. All data is synthetic."""

import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    assert_rows_equal,
    at,
    physical_plan,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.functions.periods import previous_month, day_period
from wardbook.jobs import replication
from wardbook.jobs.audit import AuditLog
from wardbook.jobs.monthly import INPATIENT_LOAD, LAB_LOAD, OUTPATIENT_LOAD
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.catalog import recent_rows
from wardbook.schemas import AUDIT_FAILURE, AUDIT_SUCCESS, REQUISITIONS, VISITS
from wardbook.sources.database import Database, DatabaseSource, DatabaseTable
from wardbook.sources.local import from_rows
from wardbook.sources.source import ParquetSource
from wardbook.sources.statistics import DatabaseStatisticsStore
from wardbook.sources.targets import DatabaseTarget

PEOPLE_DDL = """
CREATE TABLE people ("patient_id" BIGINT, "facility_id" BIGINT, "health_card" DECIMAL(20, 0),
                     "full_name" VARCHAR(10), "is_valid" INTEGER DEFAULT 1, "entered_at" TIMESTAMP)
"""


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=4
    )


def test_reads_named_connection_from_session_config(spark):
    settings = {"url": "jdbc:derby:memory:named;create=true", "connections": "3"}
    for key, value in settings.items():
        spark.conf.set(f"spark.wardbook.connection.central.{key}", value)
    central_db = Database.named(spark, "central")
    assert (central_db.url, central_db.connections) == (settings["url"], 3)
    with pytest.raises(KeyError, match="spark.wardbook.connection.other.url"):
        Database.named(spark, "other")


@pytest.mark.parametrize("split_by", ["entered_at", "admission_no"])
def test_read_partitions_are_balanced_despite_outliers(spark, database, split_by):
    typical_rows = [(5000 + i, NOW + timedelta(hours=i)) for i in range(2000)]
    rows = records(
        "admission_no entered_at",
        (-9, at("1970-01-01")),
        (10**12, at("2033-01-01")),
        *typical_rows,
    )
    database.append(table(spark, "admissions", rows), "admissions")
    partition_counts = (
        database.table("admissions", split_by)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 700
    )


@pytest.mark.parametrize(
    "step", [1, 2**54], ids=["crowded at both ends", "spread like hashes"]
)
def test_partition_column_can_span_full_bigint_range(spark, database, step):
    numbers = [
        *range(-(2**63), -(2**63) + 300 * step, step),
        *range(2**63 - 1, 2**63 - 1 - 300 * step, -step),
    ]
    database.append(
        table(spark, "admissions", [{"admission_no": number} for number in numbers]),
        "admissions",
    )
    df = database.table("admissions").select("admission_no")
    assert_rows_equal(df, zip(numbers))
    assert df.groupBy(F.spark_partition_id()).count().count() == 4


def test_report_month_of_long_history_is_balanced_across_partitions(spark, database):
    rows = [{"entered_at": NOW - timedelta(days=days)} for days in range(1000)]
    database.append(table(spark, "admissions", [*rows, {}]), "admissions")
    month = previous_month(NOW)
    admissions = (
        DatabaseSource(database, {"admissions": "entered_at"})
        .focused_on(month)
        .table("admissions")
    )
    partition_counts = (
        admissions.filter(month.holds("entered_at"))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert_rows_equal(partition_counts.select("count"), [(8,), (8,), (8,), (7,)])
    assert admissions.count() == 1001


def test_append_raises_on_jvm_timezone_mismatch(spark, database):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Kolkata"))
    try:
        with pytest.raises(RuntimeError, match="user.timezone"):
            database.append(table(spark, "admissions"), "admissions")
    finally:
        timezone_class.setDefault(original_timezone)


def test_partitioned_read_handles_empty_table(spark, database):
    database.append(table(spark, "admissions"), "admissions")
    assert [
        database.table("admissions", column).count()
        for column in ("admission_no", "entered_at")
    ] == [0, 0]


def test_insert_removes_duplicates_introduced_during_staging(
    spark, database, monkeypatch
):
    database.execute([PEOPLE_DDL])
    original_append = database.append
    monkeypatch.setattr(
        database, "append", lambda df, name: original_append(df.unionByName(df), name)
    )
    patients = table(
        spark, "patients", [{"patient_id": 1}, {"patient_id": 1}, {"patient_id": 2}]
    )
    DatabaseTable(database, "people").insert(patients.select("patient_id", "full_name"))
    assert_rows_equal(database.table("people").select("patient_id"), [(1,), (1,), (2,)])


def test_monthly_loads_over_jdbc_match_file_based_loads(
    spark, database, folder, tmp_path
):
    for name in SITE_TABLES.keys() - {"sync_catalog"}:
        database.append(table(spark, name, SITE_TABLES[name]), name)
    for name, schema in {"successes": AUDIT_SUCCESS, "failures": AUDIT_FAILURE}.items():
        database.append(from_rows(spark, [], schema), name)
    audit = AuditLog(
        spark, DatabaseTable(database, "successes"), DatabaseTable(database, "failures")
    )
    statistics = DatabaseStatisticsStore(DatabaseTable(database, "facility_stats"))
    db_source = DatabaseSource(database, {"requisitions": "required_at"})

    file_source = ParquetSource(spark, write_tables(tmp_path / "site", **SITE_TABLES))
    file_warehouse = Warehouse(folder / "files")
    file_warehouse.statistics.start_from(file_source.table("facility_stats"))
    for load in (OUTPATIENT_LOAD, OUTPATIENT_LOAD, INPATIENT_LOAD, LAB_LOAD):
        assert load.run(
            db_source, Warehouse(folder, audit), NOW, statistics=statistics
        ) == load.run(file_source, file_warehouse, NOW)

    assert_rows_equal(statistics.read(), collect_rows(file_warehouse.statistics.read()))
    assert_rows_equal(
        audit.successes.read(), collect_rows(file_warehouse.audit.successes.read())
    )


def test_recent_rows_filter_is_pushed_down_with_microsecond_precision(
    spark, database, warehouse
):
    timestamps = [
        "2024-01-14 23:50:00",
        "2024-01-14 23:50:00.000001",
        "2024-01-15 00:00:00.000001",
        "2024-01-15 00:00:00.1",
    ]
    database.append(
        table(spark, "visits", records("visit_no entered_at", *enumerate(timestamps))),
        "visits",
    )
    source = DatabaseSource(database)
    target = warehouse.targets()[0]
    as_of = at(timestamps[2])
    assert "*GreaterThanOrEqual(entered_at" in physical_plan(
        recent_rows(source.table("visits"), as_of)
    )
    replication.replicate_table(source, warehouse, [target], "visits", as_of)
    assert_rows_equal(target.read("visits", VISITS).select("visit_no"), [(1,), (2,)])


def test_database_target_loads_each_batch_exactly_once(
    spark, database, warehouse, tmp_path
):
    source = ParquetSource(spark, write_tables(tmp_path / "site", **SITE_TABLES))

    def run_replication():
        loads = replication.replicate_table(
            source, warehouse, [DatabaseTarget("db", database)], "requisitions", NOW
        )
        return [(load.status, load.rows_held) for load in loads]

    assert run_replication() == [("failed", 0)]
    database.append(table(spark, "requisitions"), "requisitions")
    assert [run_replication(), run_replication()] == [
        [("succeeded", 2)],
        [("skipped", 2)],
    ]
    target_df = DatabaseTarget("db", database).read("requisitions", REQUISITIONS)
    assert_rows_equal(
        target_df,
        collect_rows(source.table("requisitions").filter("entered_at IS NOT NULL")),
    )


def test_table_and_column_lookup_is_case_insensitive(spark, database):
    database.execute(['CREATE TABLE "People" (patient_id BIGINT, "Is_Valid" INTEGER)'])
    people = DatabaseTable(database, "people", split_by="patient_id")
    people.insert(
        table(spark, "patients", [{"patient_id": 1}, {"patient_id": 2}]).select(
            "patient_id", "is_valid"
        )
    )
    assert (
        people.update(
            spark.range(2, 4).selectExpr("id AS patient_id", "0 AS is_valid"),
            ["patient_id"],
        )
        == 1
    )
    assert_rows_equal(people.read(), [(1, 1), (2, 0)])


def test_time_window_is_balanced_without_explicit_partition_column(spark, database):
    rows = [
        {"visit_no": i, "entered_at": NOW - timedelta(hours=2000 - i)}
        for i in range(2000)
    ]
    database.append(table(spark, "visits", rows), "visits")
    day = day_period("2024-01-14")
    visits = DatabaseSource(database).focused_on(day).table("visits")
    partition_counts = (
        visits.filter(day.holds("entered_at")).groupBy(F.spark_partition_id()).count()
    )
    assert_rows_equal(partition_counts.select("count"), [(6,)] * 4)
    assert visits.count() == 2000
