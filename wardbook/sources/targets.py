"""Replication targets. Loads are atomic, and idempotent by table and batch ID."""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wardbook.functions.text import validate_table_name
from wardbook.operators.shapes import merge_schemas
from wardbook.sources.database import Database, DatabaseTable
from wardbook.sources.folders import Folder
from wardbook.sources.tables import AppendTable

RECEIPTS_TABLE = "wardbook_receipts"


class Target(ABC):
    name: str

    @abstractmethod
    def held(self, table_name: str, batch_id: str) -> int | None:
        """Return the batch's row count in this target, or ``None`` if it has not been loaded."""

    @abstractmethod
    def load(self, table_name: str, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` to a table, unless the batch has already been loaded."""

    @abstractmethod
    def table(self, table_name: str, schema: StructType) -> AppendTable | DatabaseTable:
        """Return the named target table with the given schema."""

    @abstractmethod
    def make_room(self, table_name: str, fields: Sequence[StructField]) -> None:
        """Evolve a table's schema for added or widened columns, or raise if their values would be lost."""

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        """Read all rows of a target table."""
        return self.table(table_name, schema).read()


class FolderTarget(Target):
    """A directory with one Parquet table per replicated table."""

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder

    def held(self, table_name: str, batch_id: str) -> int | None:
        # An empty schema is enough to count rows.
        return self.table(table_name, StructType()).rows_taken(batch_id)

    def load(self, table_name: str, batch_id: str, df: DataFrame) -> None:
        self.table(table_name, df.schema).append(df, batch_id)

    def table(self, table_name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.folder / validate_table_name(table_name), schema)

    def make_room(self, table_name: str, fields: Sequence[StructField]) -> None:
        """Do nothing, since each batch is stored with its own schema."""

    def stored_table(self, table_name: str) -> AppendTable:
        """Return the table with the merged, widened schema of all its batches, so rewrites lose no data."""
        files = self.table(table_name, StructType()).read().inputFiles()
        return self.table(table_name, self._shape_of(sorted(files)))

    def _shape_of(self, files: list[str]) -> StructType:
        """Infer the merged schema. Spark merges added columns but not widened types, so split and recurse on conflict."""
        try:
            return (
                self.folder.spark.read.option("mergeSchema", True)
                .parquet(*files)
                .schema
            )
        except Py4JJavaError as error:
            if len(files) < 2 or "CANNOT_MERGE" not in str(error):
                raise
        return merge_schemas(
            self._shape_of(files[: len(files) // 2]),
            self._shape_of(files[len(files) // 2 :]),
        )


class DatabaseTarget(Target):
    """A database with existing tables. Each batch and its load receipt are committed in one transaction.

    With ``add_columns``, new source columns are added to the target tables.
    """

    def __init__(self, name: str, database: Database, add_columns: bool = False):
        self.name = name
        self.database = database
        self.add_columns = add_columns
        self._preparing = threading.Lock()
        self._prepared = False

    def held(self, table_name: str, batch_id: str) -> int | None:
        self._prepare()
        query = f"SELECT row_count FROM {RECEIPTS_TABLE} WHERE batch = {_format_receipt_key(table_name, batch_id)}"
        row = self.database.query(query).first()
        return row[0] if row else None

    def load(self, table_name: str, batch_id: str, df: DataFrame) -> None:
        if self.held(table_name, batch_id) is None:
            receipt_key = _format_receipt_key(table_name, batch_id)
            DatabaseTable(self.database, table_name).insert(
                df,
                together_with=lambda row_count: f"INSERT INTO {RECEIPTS_TABLE} VALUES ({receipt_key}, {row_count})",
            )

    def table(self, table_name: str, schema: StructType) -> DatabaseTable:
        return DatabaseTable(self.database, table_name, schema=schema)

    def make_room(self, table_name: str, fields: Sequence[StructField]) -> None:
        DatabaseTable(self.database, table_name).make_room(fields, self.add_columns)

    def _prepare(self) -> None:
        with self._preparing:
            if not self._prepared and not self.database.has_table(RECEIPTS_TABLE):
                columns_ddl = (
                    "batch VARCHAR(400) NOT NULL PRIMARY KEY, row_count BIGINT NOT NULL"
                )
                self.database.execute(
                    [f"CREATE TABLE {RECEIPTS_TABLE} ({columns_ddl})"]
                )
            self._prepared = True


def _format_receipt_key(table_name: str, batch_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError(f"{batch_id!r} cannot be the name of a batch")
    return f"'{validate_table_name(table_name)}/{batch_id}'"
