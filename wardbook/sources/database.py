"""JDBC database access: parallel reads, query pushdown and atomic inserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardbook.functions.periods import DAY, Period
from wardbook.functions.text import validate_identifier, validate_table_name
from wardbook.operators.shapes import can_widen_from
from wardbook.schemas import SchemaMismatch
from wardbook.sources.scratch import materialized
from wardbook.sources.source import TimeRangeHint, Source

CONNECTION_SETTINGS = "spark.wardbook.connection"

_JDBC_BATCH_SIZE = 10_000
_HISTOGRAM_BINS = 4096
_DST_PROBE_TIMESTAMPS = [datetime(2024, 1, 15), datetime(2024, 7, 15)]
_ROW = "wardbook_row"
_SENDING = "wardbook_sending"


def quoted(column: str) -> str:
    """Quote an identifier using ANSI SQL syntax."""
    return '"' + column.replace('"', '""') + '"'


def _find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field by case-insensitive name, preferring an exact match."""
    matches = [field for field in schema if field.name.lower() == name.lower()]
    return max(matches, key=lambda field: field.name == name, default=None)


def within(column: str, period: Period, sql_type: str = "TIMESTAMP") -> str:
    """Build an ANSI SQL predicate that checks whether a column of type ``sql_type`` falls within ``period``."""
    midnight = " 00:00:00" if sql_type == "TIMESTAMP" else ""
    start, end = (
        f"CAST('{day}{midnight}' AS {sql_type})"
        for day in (period.first, period.last + DAY)
    )
    return f"{quoted(column)} >= {start} AND {quoted(column)} < {end}"


def _get_sql_time_type(field: StructField) -> str:
    return "DATE" if field.dataType == DateType() else "TIMESTAMP"


class Database:
    """A JDBC database. Each read or write runs at most ``connections`` concurrent statements.

    ``options`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 8, **options: str
    ):
        self.spark = spark
        self.url = url
        self.connections = int(connections)
        self._options = options

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Database:
        """Create a ``Database`` from the Spark config keys ``spark.wardbook.connection.<name>.<option>``."""
        prefix = f"{CONNECTION_SETTINGS}.{name}."
        settings = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in settings:
            raise KeyError(f"no connection is named {name!r}: set {prefix}url")
        return cls(spark, **settings)

    @cached_property
    def _properties(self) -> dict[str, str]:
        batch_size = str(_JDBC_BATCH_SIZE)
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": batch_size,
            "batchsize": batch_size,
            **self._options,
        }
        self._require_true_times(properties)
        return properties

    def _require_true_times(self, properties: Mapping[str, str]) -> None:
        """Raise if Spark silently shifts timezone-naive timestamps by the JVM's UTC offset, as with some databases."""
        timezone_cls = self.spark._jvm.java.util.TimeZone
        if timezone_cls.getDefault().hasSameRules(timezone_cls.getTimeZone("UTC")):
            return
        values = ", ".join(
            f"(CAST('{timestamp}' AS TIMESTAMP))" for timestamp in _DST_PROBE_TIMESTAMPS
        )
        probe_df = self._query(
            f"SELECT moment FROM (VALUES {values}) t(moment)", properties
        )
        if (
            sorted(timestamp for (timestamp,) in probe_df.collect())
            != _DST_PROBE_TIMESTAMPS
        ):
            raise RuntimeError(
                "times would be shifted on their way; start the JVMs with -Duser.timezone=UTC"
            )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result."""
        return self._query(sql, self._properties)

    def _query(self, sql: str, properties: Mapping[str, str]) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **properties)
            .load()
        )

    def table(
        self, name: str, split_by: str | None = None, hint: TimeRangeHint | None = None
    ) -> DataFrame:
        """Read a full table in parallel, range-partitioned on ``split_by`` or the first eligible column.

        With a time range ``hint``, only rows in its period are used to balance the partitions.
        """
        name = self.stored_name(name) or name
        df = self.spark.read.jdbc(self.url, name, properties=self._properties)
        splittable_types = (IntegralType, DecimalType, DateType, TimestampNTZType)
        if split_by is None:
            field = next(
                (
                    field
                    for field in df.schema
                    if isinstance(field.dataType, splittable_types)
                ),
                None,
            )
        elif (field := _find_field(df.schema, split_by)) is None:
            raise KeyError(f"{name} has no column {split_by}")
        boundaries = (
            self._cuts(name, df.schema, field, hint)
            if field and self.connections > 1
            else []
        )
        if not boundaries:
            return df
        column = quoted(field.name)
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._properties
        )

    def _cuts(
        self,
        table: str,
        schema: StructType,
        field: StructField,
        hint: TimeRangeHint | None,
    ) -> list[str]:
        """Return partition boundaries, as SQL literals, that give roughly equal row counts.

        Equal-width ranges are prone to skew: one mistyped year would send all the work to a single task.
        """
        predicate = f"{quoted(field.name)} IS NOT NULL"
        if hint and (time_field := _find_field(schema, hint.column)):
            predicate += f" AND {within(time_field.name, hint.period, _get_sql_time_type(time_field))}"
        bins = self._histogram(table, field, predicate)
        target_size = sum(row_count for _, row_count in bins) / self.connections
        boundaries, partition_size = [], 0
        for start, row_count in bins:
            if partition_size >= target_size:
                boundaries.append(start)
                partition_size = 0
            partition_size += row_count
        return boundaries

    def _histogram(
        self, table: str, field: StructField, predicate: str
    ) -> list[tuple[str, int]]:
        """Bin rows matching ``predicate`` by day or numeric range and return sorted (minimum, row count) pairs."""
        column = quoted(field.name)

        def query_bins(bin_expr: str, where: str = "1 = 1") -> list[tuple]:
            """Return the minimum, maximum and row count of each bin."""
            values_sql = f"SELECT {column} AS v, {bin_expr} AS cell FROM {table} WHERE {predicate} AND {where}"
            counts_sql = f"SELECT MIN(v) AS low, MAX(v) AS high, COUNT(*) AS n FROM ({values_sql}) c GROUP BY cell"
            return sorted(self.query(counts_sql).collect())

        if not isinstance(field.dataType, NumericType):
            daily_bins = query_bins(f"CAST({column} AS DATE)")
            return [
                (f"CAST('{low}' AS {_get_sql_time_type(field)})", row_count)
                for low, _, row_count in daily_bins
            ]

        # Subdivide bins that exceed the target partition size.
        pending_bins, final_bins = query_bins("0"), []
        target_size = (
            sum(row_count for _, _, row_count in pending_bins) / self.connections
        )
        while pending_bins:
            low, high, row_count = pending_bins.pop()
            if row_count > target_size and high - low >= 2:
                width = int(high - low) // _HISTOGRAM_BINS + 1
                # Divide before subtracting, since the difference of two 64-bit values can overflow.
                bin_expr = f"FLOOR({column} / {width} - ({int(low) // width}))"
                pending_bins += query_bins(
                    bin_expr, f"{column} BETWEEN {low} AND {high}"
                )
            else:
                final_bins.append((low, row_count))
        return [(str(low), row_count) for low, row_count in sorted(final_bins)]

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in parallel, creating the table if needed. Task retries may insert duplicates."""
        properties = self._properties | {"numPartitions": str(self.connections)}
        df.write.jdbc(self.url, validate_identifier(table), "append", properties)

    @contextmanager
    def upload(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``df`` exactly once into a temporary staging table and yield the table's name and row count.

        Spark commits each partition separately, so losing an executor can cause duplicate writes.
        Each row is therefore tagged with a stable row ID and a random attempt ID, which the
        database uses to deduplicate the staging table before any target table is modified.
        """
        table = f"wardbook_upload_{uuid.uuid4().hex}"
        try:
            with materialized(
                df.withColumn(_ROW, F.monotonically_increasing_id()), "upload"
            ) as numbered_df:
                attempt_id = F.expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))")
                self.append(numbered_df.withColumn(_SENDING, attempt_id), table)
                expected_count = numbered_df.count()
            if (
                self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]
                != expected_count
            ):
                self._drop_surplus(table)
            yield table, expected_count
        finally:
            if self.has_table(table):
                self.execute([f"DROP TABLE {table}"])

    def _drop_surplus(self, table: str) -> None:
        row_id = quoted(_ROW)
        attempt_id = quoted(_SENDING)
        dups = f"SELECT 1 FROM {table} t WHERE t.{row_id} = {table}.{row_id} AND t.{attempt_id} < {table}.{attempt_id}"
        self.execute(
            [
                f"CREATE INDEX {table}_rows ON {table} ({row_id})",
                f"DELETE FROM {table} WHERE EXISTS ({dups})",
            ]
        )

    def execute(self, statements: Sequence[str]) -> list[int]:
        """Run statements in a single transaction and return the affected row count of each."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                update_counts = [
                    statement.executeLargeUpdate(sql) for sql in statements
                ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return update_counts

    def has_table(self, name: str) -> bool:
        return self.stored_name(name) is not None

    def stored_name(self, name: str) -> str | None:
        """Resolve a table name case-insensitively to its quoted SQL identifier, or ``None`` if it does not exist."""
        schema, _, table = validate_table_name(name).rpartition(".")
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            # In JDBC metadata patterns, an underscore matches any single character.
            for to_pattern in (normalize_case, lambda part: "_" * len(part)):
                schema_pattern = to_pattern(schema) or connection.getSchema()
                matches = metadata.getTables(
                    connection.getCatalog(), schema_pattern, to_pattern(table), None
                )
                while matches.next():
                    parts = [matches.getString("TABLE_SCHEM")] * bool(schema) + [
                        matches.getString("TABLE_NAME")
                    ]
                    if ".".join(parts).lower() == name.lower():
                        return ".".join(map(quoted, parts))
        return None

    def stored_columns(self, table: str, names: Sequence[str]) -> dict[str, str]:
        """Map each of ``names`` to the quoted identifier of the matching table column."""
        schema = self.query(f"SELECT * FROM {table}").schema
        if missing := [name for name in names if _find_field(schema, name) is None]:
            raise KeyError(f"{table} lacks the columns {missing}")
        return {name: quoted(_find_field(schema, name).name) for name in names}

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL column type that Spark's JDBC dialect for this database maps ``data_type`` to."""
        sql = self.spark._jvm.org.apache.spark.sql
        jvm_type = sql.types.DataType.fromJson(data_type.json())
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, dialect
        ).databaseTypeDefinition()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


class DatabaseTable:
    """An existing database table with atomic writes.

    Spark's JDBC writer only supports inserts, so rows are loaded into a staging table in parallel
    and then applied in a single transaction. Omitted columns take their default values.
    Table and column names are case-insensitive. If ``schema`` is given, reads are conformed to it.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        split_by: str | None = None,
        schema: StructType | None = None,
    ):
        self.database = database
        self.name = validate_table_name(name)
        self.split_by = split_by
        self.schema = schema

    def read(self) -> DataFrame:
        df = self.database.table(self.name, self.split_by)
        return df if self.schema is None else df.to(self.schema)

    def insert(
        self, df: DataFrame, together_with: Callable[[int], str] | None = None
    ) -> None:
        """Insert ``df``. ``together_with`` takes the row count and returns SQL to run in the same transaction."""
        with self._change(df) as change:
            extra_statements = [together_with(change.count)] if together_with else []
            self.database.execute([*extra_statements, change.insert()])

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], series: str | None = None
    ) -> None:
        """Insert the rows whose ``keys`` are not already in the table.

        A single ``series`` is small, so the database checks its keys within the insert transaction.
        Other inputs may be as large as a full table, so they are anti-joined against existing keys before upload.
        """
        if series is None:
            self.insert(
                df.join(self.read().select(*keys).distinct(), list(keys), "left_anti")
            )
            return
        with self._change(df) as change:
            exists_sql = f"SELECT 1 FROM {change.table} WHERE {change.match(keys)}"
            self.database.execute(
                [f"{change.insert()} WHERE NOT EXISTS ({exists_sql})"]
            )

    def replace_by_key(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by deleting existing rows with matching non-null keys and then inserting."""
        with self._change(df) as change:
            delete_sql = f"DELETE FROM {change.table} WHERE EXISTS (SELECT 1 {change.partner(keys)})"
            self.database.execute([delete_sql, change.insert()])

    def replace_where(self, values_df: DataFrame, df: DataFrame) -> None:
        """Delete rows matching the single-column ``values_df``, using null-safe equality, and insert ``df``."""
        (name,) = values_df.columns
        with self._change(values_df) as deletion, self._change(df) as change:
            delete = f"DELETE FROM {deletion.table} WHERE {deletion.columns[name]}"
            column = quoted(name)
            delete_values = f"{delete} IN (SELECT u.{column} FROM {deletion.upload} u)"
            delete_nulls = f"{delete} IS NULL AND EXISTS (SELECT 1 FROM {deletion.upload} u WHERE u.{column} IS NULL)"
            self.database.execute([delete_values, delete_nulls, change.insert()])

    def update(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Update non-key columns from ``df``, which must be unique on ``keys``, and return the affected row count."""
        with self._change(df) as change:
            from_sql = change.partner(keys)
            value_cols = [name for name in df.columns if name not in keys]
            set_sql = ", ".join(
                f"{change.columns[name]} = (SELECT u.{quoted(name)} {from_sql})"
                for name in value_cols
            )
            return self.database.execute(
                [
                    f"UPDATE {change.table} SET {set_sql} WHERE EXISTS (SELECT 1 {from_sql})"
                ]
            )[0]

    def make_room(
        self, fields: Sequence[StructField], add_columns: bool = False
    ) -> None:
        """Raise ``SchemaMismatch`` unless the table can store ``fields`` without data loss.

        A successful insert does not prove this, since databases silently drop excess decimals. With ``add_columns``,
        missing columns are added atomically. Altering existing columns is left to the table's owner.
        """
        table = self.database.stored_name(self.name) or self.name
        schema = self.database.query(f"SELECT * FROM {table}").schema
        new_columns, errors = [], []
        for field in fields:
            target_field = _find_field(schema, field.name)
            if target_field is None and add_columns:
                new_columns.append(
                    f"{quoted(field.name)} {self.database.column_type(field.dataType)}"
                )
            elif target_field is None or not can_widen_from(
                target_field.dataType, field.dataType
            ):
                target_type = (
                    target_field.dataType.simpleString() if target_field else "missing"
                )
                errors.append(
                    f"{field.name} is {target_type} and has to hold {field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaMismatch(f"{self.name} must be altered: {'; '.join(errors)}")
        if new_columns:
            self.database.execute(
                [f"ALTER TABLE {table} ADD {column}" for column in new_columns]
            )

    @contextmanager
    def _change(self, df: DataFrame) -> Iterator[_ChangeSqlFragments]:
        table = self.database.stored_name(self.name) or self.name
        columns = self.database.stored_columns(table, df.columns)
        with self.database.upload(df) as (staging_table, row_count):
            yield _ChangeSqlFragments(table, columns, staging_table, row_count)


@dataclass(frozen=True)
class _ChangeSqlFragments:
    """SQL fragments for applying a staging table, aliased as ``u``, to a target table."""

    table: str
    columns: Mapping[str, str]
    upload: str
    count: int

    def insert(self) -> str:
        src_cols = ", ".join(map(quoted, self.columns))
        return f"INSERT INTO {self.table} ({', '.join(self.columns.values())}) SELECT {src_cols} FROM {self.upload} u"

    def match(self, keys: Sequence[str]) -> str:
        return " AND ".join(
            f"u.{quoted(key)} = {self.table}.{self.columns[key]}" for key in keys
        )

    def partner(self, keys: Sequence[str]) -> str:
        return f"FROM {self.upload} u WHERE {self.match(keys)}"


class DatabaseSource(Source):
    """A source that reads database tables from ``schema``, or from the connection's default schema.

    ``split_by`` maps table names to partition columns, for tables where the default column is unsuitable.
    """

    def __init__(
        self,
        database: Database,
        split_by: Mapping[str, str] | None = None,
        schema: str | None = None,
    ):
        self.spark = database.spark
        self.database = database
        self.split_by = dict(split_by or {})
        self.schema = schema

    def stored(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}" if self.schema else name
        return self.database.table(table, self.split_by.get(name), self.focus_of(name))

    def declared(self, name: str, schema: StructType) -> DataFrame:
        return self.stored(name).select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
