"""Managed tables, CSV staging, scratch space and source checks. Damaged files are made up for the tests."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import DecimalType

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import arrow_table, assert_rows_equal
from wardbook.schemas import BIGINT, DATE, BOOLEAN, TEXT, TIME, SchemaMismatch, columns
from wardbook.sources import scratch
from wardbook.sources.local import collect_if_small, from_rows
from wardbook.sources.source import ParquetSource
from wardbook.sources.tables import (
    AppendTable,
    CsvStagingArea,
    PublishedTable,
    VersionedTable,
)

SCHEMA = columns(x=BIGINT, day=DATE)
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *values: from_rows(spark, values, SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after most rows have been written."""
    return spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS x", f"DATE '{MONDAY}' AS day"
    )


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def test_append_is_idempotent_per_batch_and_readable_as_plain_parquet(
    spark, folder, rows
):
    table = AppendTable(folder, SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(rows((1, MONDAY), (1, MONDAY)), "a")
    table.append(rows((9, MONDAY)), "a")
    table.append(rows((2, None)), "b")
    expected = [(1, MONDAY), (1, MONDAY), (2, None)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.read.parquet(folder.path).drop("wardbook_batch"), expected)


def test_append_missing_inserts_only_new_keys_and_skips_empty_batches(folder, rows):
    table = AppendTable(folder, SCHEMA)
    table.append_missing(rows((1, MONDAY)), ["x"])
    for _ in range(2):
        table.append_missing(rows((1, TUESDAY), (2, TUESDAY)), ["x"])
    assert_rows_equal(table.read(), [(1, MONDAY), (2, TUESDAY)])
    assert len(table.batches()) == 2


def test_failed_append_commits_nothing(folder, failing):
    table = AppendTable(folder, SCHEMA)
    with pytest.raises(SPARK_ERRORS, match="lost"):
        table.append(failing, "a")
    assert not table.holds("a")
    assert_rows_equal(table.read(), [])


def test_failed_replace_preserves_previous_version(folder, rows, failing):
    table = VersionedTable(folder, SCHEMA, "day")
    table.replace(rows((1, MONDAY)), marks={"step": 1})
    with pytest.raises(SPARK_ERRORS, match="lost"):
        table.replace(failing, marks={"step": 2})
    reopened = VersionedTable(folder, SCHEMA, "day")
    assert_rows_equal(reopened.read(), [(1, MONDAY)])
    assert reopened.current().marks == {"step": 1}


def test_rewrite_writes_only_selected_partitions_and_deletes_no_files(folder, rows):
    table = VersionedTable(folder, SCHEMA, "day")
    table.replace(rows((1, MONDAY), (2, TUESDAY), (3, None)))
    files_before = list_parquet_files(folder)
    snapshot_df = table.read()

    table.rewrite(
        lambda df: df.filter("day IS NULL").selectExpr("x * 10 AS x", "day"),
        [TUESDAY, None],
    )

    assert_rows_equal(table.read(), [(1, MONDAY), (30, None)])
    assert_rows_equal(table.read([MONDAY, TUESDAY]), [(1, MONDAY)])
    assert_rows_equal(snapshot_df, [(1, MONDAY), (2, TUESDAY), (3, None)])
    assert (
        files_before < list_parquet_files(folder)
        and len(list_parquet_files(folder) - files_before) == 1
    )
    assert {Path(path).name for path in table.superseded()} == {
        f"day={TUESDAY}",
        "day=__HIVE_DEFAULT_PARTITION__",
    }


def test_rewrite_cannot_overwrite_unread_partition(folder, rows):
    table = VersionedTable(folder, SCHEMA, "parity", "x % 2")
    table.replace(rows((1, MONDAY), (2, MONDAY)))
    with pytest.raises(ValueError, match="did not read"):
        table.rewrite(lambda df: df.selectExpr("x + 1 AS x", "day"), [1])
    assert_rows_equal(table.read(), [(1, MONDAY), (2, MONDAY)])


def test_concurrent_write_conflict_fails_second_commit(folder, rows):
    table = VersionedTable(folder, SCHEMA)

    def transform_with_concurrent_write(df):
        VersionedTable(folder, SCHEMA).replace(rows((2, MONDAY)))
        return df.unionByName(rows((1, MONDAY)))

    with pytest.raises(FileExistsError):
        table.rewrite(transform_with_concurrent_write)
    assert_rows_equal(table.read(), [(2, MONDAY)])


def test_published_table_exposes_only_current_rows_to_external_readers(
    spark, folder, rows, failing
):
    table = PublishedTable(folder, SCHEMA, "day")
    table.replace(rows((1, MONDAY), (2, TUESDAY)))
    table.rewrite(lambda df: df.selectExpr("x * 10 AS x", "day"), [MONDAY])
    with pytest.raises(SPARK_ERRORS, match="lost"):
        table.replace(failing)
    assert_rows_equal(
        spark.read.parquet(folder.path).select("x", "day"), [(10, MONDAY), (2, TUESDAY)]
    )
    (superseded_path,) = table.superseded()
    assert (
        pq.read_table(superseded_path)["x"].to_pylist() == [1]
        and len(list_parquet_files(folder)) == 2
    )


def test_published_table_hides_stale_files_from_interrupted_writer(spark, folder, rows):
    for value in (1, 2):
        VersionedTable(folder, SCHEMA).replace(rows((value, MONDAY)))
    PublishedTable(folder, SCHEMA).replace(rows((3, MONDAY)))
    assert_rows_equal(spark.read.parquet(folder.path).select("x"), [(3,)])


CSV_SCHEMA = columns(
    first=TEXT, card=DecimalType(20, 0), day=DATE, time=TIME, flag=BOOLEAN, last=TEXT
)
csv_texts = st.one_of(
    st.sampled_from([*EDGE_CASE_STRINGS, "\r", '"', "\\", "﻿", "\0"]),
    st.text(' ,"\\\r\n#a\t'),
    st.text(),
)
csv_rows = st.tuples(
    csv_texts,
    st.none() | st.decimals(1 - 10**20, 10**20 - 1, places=0),
    st.none() | st.dates(),
    st.none() | st.datetimes(),
    st.none() | st.booleans(),
    csv_texts,
)


@pytest.mark.parametrize("keep_empty", [False, True])
@given(values=st.lists(csv_rows, min_size=40))
def test_csv_staging_round_trip_is_lossless_except_for_empty_strings(
    spark, keep_empty, values
):
    stage = CsvStagingArea(
        scratch.create_scratch_folder(spark, "csv"), CSV_SCHEMA, keep_empty
    )
    stage.replace(from_rows(spark, values, CSV_SCHEMA))
    expected = [
        [None if value == "" and not keep_empty else value for value in row]
        for row in values
    ]
    assert_rows_equal(stage.read(), expected)


def test_csv_staging_preserves_nulls_and_whitespace_in_single_column(spark, folder):
    stage = CsvStagingArea(folder, columns(note=TEXT))
    values = [(None,), (" ",), ("note",), (None,)]
    stage.replace(from_rows(spark, values, stage.schema))
    assert_rows_equal(stage.read(), values)


def test_csv_staging_overwrites_files_and_maps_columns_by_position(folder, rows):
    CsvStagingArea(folder, SCHEMA).replace(rows((1, MONDAY)))
    CsvStagingArea(folder, SCHEMA).replace(rows((2, TUESDAY)))
    renamed_df = CsvStagingArea(folder, columns(day=BIGINT, x=DATE)).read()
    assert_rows_equal(renamed_df, [(2, TUESDAY)])
    (staged_file,) = Path(folder.path).rglob("*.csv")
    assert staged_file.read_text() == f"x,day\n2,{TUESDAY}\n"


@pytest.mark.parametrize("line", ["1", "1,2024-01-15,3", "one,2024-01-15"])
def test_csv_read_fails_on_malformed_record(folder, rows, line):
    stage = CsvStagingArea(folder, SCHEMA)
    stage.replace(rows((1, MONDAY)))
    (Path(folder.path) / "version=1" / "more.csv").write_text(f"x,day\n{line}\n")
    with pytest.raises(SPARK_ERRORS, match="MALFORMED"):
        stage.read().collect()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_exit(spark, rows):
    with scratch.materialized(rows((1, MONDAY)), "test") as materialized_df:
        assert_rows_equal(materialized_df, [(1, MONDAY)])
        path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_cleanup_scratch_preserves_other_runs_in_checkpoint_dir(spark, rows):
    other_run_dir = (
        Path(spark.conf.get("spark.checkpoint.dir")) / "wardbook-of-another-run"
    )
    scratch_file = Path(
        scratch.materialize(rows((1, MONDAY)), "test")
        .inputFiles()[0]
        .removeprefix("file:")
    )
    other_run_dir.mkdir()
    scratch.cleanup_scratch(spark)
    assert other_run_dir.exists() and not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session, "test")


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert len(collect_if_small(spark.range(5), at_most=5)) == 5
    assert collect_if_small(spark.range(6), at_most=5) is None


def test_schema_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    admissions = arrow_table("admissions", []).drop_columns(["dept_code", "is_valid"])
    pq.write_table(
        admissions.append_column("is_valid", admissions["patient_id"]),
        tmp_path / "admissions.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="dept_code is missing, expected int; is_valid is bigint, expected int",
    ):
        ParquetSource(spark, tmp_path).checked("admissions")
