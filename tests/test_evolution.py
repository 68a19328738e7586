"""Tests for table replication with schema evolution."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import UnreliableTarget, assert_rows_equal, at
from wardbook.jobs.compaction import compact
from wardbook.jobs.evolution import SchemaEvolutionReplicator, replicate_evolving
from wardbook.operators.shapes import check_schema_evolution
from wardbook.schemas import SchemaMismatch
from wardbook.sources.database import Database
from wardbook.sources.source import ParquetSource
from wardbook.sources.targets import DatabaseTarget

# Each case is (SQL expression of the old type, widened type, expected value when read back).
WIDENINGS = [
    ("-128Y", "smallint", -128),
    ("32767S", "bigint", 32_767),
    ("2147483647", "bigint", 2**31 - 1),
    ("2147483647", "double", 2.0**31 - 1),
    ("-2147483647", "decimal(12,2)", Decimal("-2147483647.00")),
    ("9223372036854775807L", "decimal(20,0)", Decimal(2**63 - 1)),
    ("0.5F", "double", 0.5),
    ("CAST(-99.5 AS decimal(3,1))", "decimal(30,4)", Decimal("-99.5000")),
    ("DATE '2023-03-12'", "timestamp_ntz", datetime(2023, 3, 12)),
    ("array(1, NULL)", "array<bigint>", [1, None]),
    (
        "named_struct('a', DATE '2024-02-29', 'b', 1)",
        "struct<a:date,c:string,b:bigint>",
        (date(2024, 2, 29), None, 1),
    ),
]


def test_supported_type_widenings_read_old_files_without_loss(spark, folder):
    old_df = spark.range(1).selectExpr(
        *(f"{value} AS c{i}" for i, (value, _, _) in enumerate(WIDENINGS))
    )
    new_schema = StructType.fromDDL(
        ", ".join(f"C{i} {dtype}" for i, (_, dtype, _) in enumerate(WIDENINGS))
    )
    old_df.write.parquet(folder.path)
    assert (
        len(check_schema_evolution(old_df.schema, new_schema)) == len(WIDENINGS)
        and check_schema_evolution(new_schema, StructType(new_schema.fields[::-1]))
        == []
    )
    assert list(spark.read.schema(new_schema).parquet(folder.path).first()) == [
        value for _, _, value in WIDENINGS
    ]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("bigint", "int"),
        ("bigint", "double"),
        ("int", "float"),
        ("int", "string"),
        ("decimal(12,2)", "decimal(12,3)"),
        ("decimal(12,2)", "decimal(20,1)"),
        ("timestamp_ntz", "date"),
        ("timestamp_ntz", "timestamp"),
        ("array<bigint>", "array<int>"),
        ("struct<a:int,b:int>", "struct<a:int>"),
    ],
)
def test_incompatible_changes_raise_with_column_name_and_both_types(spark, old, new):
    with pytest.raises(SchemaMismatch) as exc_info:
        check_schema_evolution(
            StructType.fromDDL(f"code {old}, gone int"),
            StructType.fromDDL(f"code {new}"),
        )
    assert (
        str(exc_info.value)
        == f"code was {old} and is now {new}; gone was int and is now missing"
    )


@pytest.fixture
def shaped(spark, tmp_path):
    """Return a source factory. Each table has the given columns plus `entered_at`, with four daily rows and one undated row."""

    def write_source(**tables: list[str]) -> ParquetSource:
        source = ParquetSource(
            spark, tmp_path / f"source{len(list(tmp_path.glob('source*')))}"
        )
        entered_at_expr = "if(id = 0, NULL, make_timestamp_ntz(2024, 1, int(id), 0, 0, 0)) AS entered_at"
        for name, columns in tables.items():
            spark.range(5, numPartitions=1).selectExpr(
                *columns, entered_at_expr
            ).write.parquet(source.path(name))
        return source

    return write_source


def test_schema_evolution_keeps_old_batches_and_narrowing_fails_only_affected_table(
    warehouse, shaped
):
    narrow_cols = ["int(id) AS code"]
    wide_cols = ["'new' AS ward", "id AS code"]
    target = warehouse.targets()[0]
    beds = SchemaEvolutionReplicator(warehouse, target, "beds")

    def run_replication(day: int, **tables: list[str]) -> list[tuple]:
        results = replicate_evolving(
            shaped(**tables), warehouse, target, tables, date(2024, 1, day)
        )
        return [
            (result.status, result.rows_written, *result.changes) for result in results
        ]

    assert (
        run_replication(1, beds=narrow_cols, cots=narrow_cols) == [("succeeded", 2)] * 2
    )
    initial_files = set(beds.read().inputFiles())
    assert run_replication(2, beds=wide_cols)[0] == (
        "succeeded",
        1,
        "added ward string",
        "widened code from int to bigint",
    )
    assert run_replication(3, beds=[wide_cols[0], *narrow_cols], cots=narrow_cols) == [
        ("failed", 0),
        ("succeeded", 2),
    ]
    assert run_replication(4, beds=wide_cols) == [("succeeded", 2)] and run_replication(
        4, beds=wide_cols
    ) == [("skipped", 0)]

    expected = [(None, 0, 1), (None, 1, 1), ("new", 2, 2), ("new", 3, 4), ("new", 4, 4)]
    assert_rows_equal(
        beds.read().selectExpr("ward", "code", "day(copied_at)"), expected
    )
    assert (
        initial_files < set(beds.read().inputFiles())
        and dict(beds.read().dtypes)["code"] == "bigint"
    )
    expected_error = "SchemaMismatch: code was bigint and is now int"
    assert_rows_equal(
        warehouse.audit.failures.read().select("task_id", "error_message"),
        [("load_primary:beds", expected_error)],
    )
    assert warehouse.audit.successes.read().count() == 5

    compact(target.stored_table("beds"))
    assert run_replication(5, beds=wide_cols) == [("succeeded", 0)]
    assert_rows_equal(
        beds.read().selectExpr("ward", "code", "day(copied_at)"), expected
    )


def test_failed_batch_leaves_watermark_and_schema_unchanged(warehouse, shaped):
    narrow_source = shaped(beds=["int(id) AS code"])
    target = UnreliableTarget("far", warehouse.folder / "far")
    for day, source, target.is_down in (
        (1, narrow_source, False),
        (2, shaped(beds=["id AS code"]), True),
        (3, narrow_source, False),
    ):
        (result,) = replicate_evolving(
            source, warehouse, target, ["beds"], at(f"2024-01-0{day}")
        )
        assert bool(result.error) == target.is_down
    assert_rows_equal(
        SchemaEvolutionReplicator(warehouse, target, "beds").read().select("code"),
        [(0,), (1,), (2,), (3,)],
    )


CENTS = ["CAST(id + 0.25 AS decimal(6,2)) AS fee"]
FINER = ["CAST(id + 0.1234 AS decimal(8,4)) AS fee"]


@pytest.fixture
def database(spark):
    """Create an embedded Derby database with a table that stores fees to two decimal places."""
    db = Database(
        spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=1
    )
    db.execute(
        [
            "CREATE TABLE beds (fee DECIMAL(6, 2), entered_at TIMESTAMP, copied_at TIMESTAMP)"
        ]
    )
    return db


def test_database_target_rejects_batch_that_would_lose_precision(
    warehouse, shaped, database
):
    target = DatabaseTarget("central", database)
    widened_source = shaped(beds=FINER)
    replicate_evolving(shaped(beds=CENTS), warehouse, target, ["beds"], "2024-01-01")
    (failed_result,) = replicate_evolving(
        widened_source, warehouse, target, ["beds"], "2024-01-02"
    )
    assert_rows_equal(
        database.table("beds").select("fee"), [(Decimal("0.25"),), (Decimal("1.25"),)]
    )
    assert (
        failed_result.error
        == "SchemaMismatch: beds must be altered: fee is decimal(6,2) and has to hold decimal(8,4)"
    )

    manual_migration = [
        "ALTER TABLE beds ADD finer DECIMAL(12, 6)",
        "UPDATE beds SET finer = fee",
    ]
    database.execute(
        [
            *manual_migration,
            "ALTER TABLE beds DROP fee",
            "RENAME COLUMN beds.finer TO fee",
        ]
    )
    replicate_evolving(widened_source, warehouse, target, ["beds"], "2024-01-02")
    fees = SchemaEvolutionReplicator(warehouse, target, "beds").read().select("fee")
    assert_rows_equal(fees, [(Decimal(fee),) for fee in ("0.25", "1.25", "2.1234")])


def test_database_target_adds_columns_only_if_enabled_and_existing_columns_are_compatible(
    warehouse, shaped, database
):
    def run_replication(
        source: ParquetSource, day: int, add_columns: bool
    ) -> str | None:
        target = DatabaseTarget("central", database, add_columns)
        return replicate_evolving(
            source, warehouse, target, ["beds"], date(2024, 1, day)
        )[0].error

    new_cols = ["'east' AS ward", "id + 5000000000 AS `bed no`"]
    extended_source = shaped(beds=[*new_cols, *CENTS])
    assert run_replication(shaped(beds=CENTS), 1, add_columns=False) is None
    assert "ward is missing and has to hold string" in run_replication(
        extended_source, 2, add_columns=False
    )
    assert "fee is decimal(6,2)" in run_replication(
        shaped(beds=[*new_cols, *FINER]), 2, add_columns=True
    )
    assert len(database.table("beds").columns) == 3
    assert run_replication(extended_source, 2, add_columns=True) is None
    expected = [
        (Decimal("0.25"), None, None),
        (Decimal("1.25"), None, None),
        (Decimal("2.25"), "east", 5_000_000_002),
    ]
    assert_rows_equal(database.table("beds").select("fee", "ward", "bed no"), expected)
