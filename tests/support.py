"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.operators import skew
from wardbook.schemas import SOURCE_TABLES
from wardbook.sources.targets import FolderTarget

NOW = datetime(2024, 1, 15)

_STRING_PARSERS = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}
_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}

# Defaults for columns that a test does not set; all other columns default to null.
_COLUMN_DEFAULTS = {
    "facility_id": 1,
    "is_valid": 1,
    "visit_type": 1,
    "reg_flag": 1,
    "profile_status": 2,
    "profile_type": 16,
}


class UnreliableTarget(FolderTarget):
    """A target whose loads raise ConnectionError until a test sets `is_down` to False."""

    is_down = True

    def load(self, table: str, batch: str, df: DataFrame) -> None:
        if self.is_down:
            raise ConnectionError(f"{self.name} is down")
        super().load(table, batch, df)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables by lowering the hot-key threshold and disabling automatic broadcast joins."""
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), patch.object(skew, "MIN_HOT_ROWS", 1):
        yield


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def records(column_names: str, *rows: Sequence) -> list[dict]:
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Timestamps, dates and decimals may be given as strings."""
    schema = SOURCE_TABLES[name]

    def get_field_value(row: Mapping, field: StructField) -> object:
        value = row.get(field.name, _COLUMN_DEFAULTS.get(field.name))
        parser = _STRING_PARSERS.get(type(field.dataType))
        return parser(value) if parser and isinstance(value, str) else value

    filled_rows = [
        {field.name: get_field_value(row, field) for field in schema} for row in rows
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SOURCE_TABLES[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a folder as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str | Path):
    """Return a DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of a DuckDB query on the folder's tables."""
    expected = connect_duckdb(folder).sql(sql)
    duckdb_types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types, strict=True)
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"found columns {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, expected.fetchall())
