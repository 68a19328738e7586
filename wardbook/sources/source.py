"""Data sources that provide input tables to jobs."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from wardbook.functions.periods import Period
from wardbook.schemas import ENTRY_TIME_COLUMN, SOURCE_TABLES, require_columns
from wardbook.sources.folders import Folder
from wardbook.sources.layouts import TimePartitionLayout

# Subfolder of a Parquet source where ``<name>.json`` stores the fields of that table's ``TimePartitionLayout``.
LAYOUTS_DIR = "_layouts"

# By default Spark ignores files over a week older than the newest file, which would drop late-arriving data.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TimeRangeHint:
    """A hint that a job only uses the rows of a table whose time ``column`` falls within ``period``."""

    column: str
    period: Period


class Source(ABC):
    """A set of named tables. Those in ``schemas.SOURCE_TABLES`` are read with their declared schema."""

    spark: SparkSession
    # Whether table names are qualified as ``schema.table``.
    has_schemas = False

    _period: Period | None = None
    _times: Mapping[str, str] | None = None

    @abstractmethod
    def stored(self, name: str) -> DataFrame:
        """Read a table with its physical schema and column order."""

    @abstractmethod
    def declared(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema."""

    def table(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return (
            self.declared(name, SOURCE_TABLES[name])
            if name in SOURCE_TABLES
            else self.stored(name)
        )

    def schema_of(self, name: str) -> StructType:
        """Return the schema of the DataFrame that ``table`` returns."""
        return (
            SOURCE_TABLES[name] if name in SOURCE_TABLES else self.stored(name).schema
        )

    def checked(self, name: str) -> DataFrame:
        """Like ``table``, but fail fast if the table cannot supply its declared columns."""
        return self.table(name)

    def focused_on(
        self, period: Period, time_columns: Mapping[str, str] | None = None
    ) -> Self:
        """Return a copy of this source with a time range hint for ``period``.

        ``time_columns`` maps tables to their filter columns; unlisted tables are read in full. By default, every table
        uses the entry time column. Pruning is best-effort, so the job must still apply its own filter.
        """
        hinted_source = copy(self)
        hinted_source._period, hinted_source._times = period, time_columns
        return hinted_source

    def focus_of(self, name: str) -> TimeRangeHint | None:
        column = ENTRY_TIME_COLUMN if self._times is None else self._times.get(name)
        return TimeRangeHint(column, self._period) if column and self._period else None

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


class ParquetSource(Source):
    """A source that reads each table from ``<folder>/<name>.parquet``, either a single file or a folder of files.

    ``layouts`` describes time-partitioned tables that have no layout metadata in the source.
    Streams read at most ``files_per_batch`` files per micro-batch to bound the work in each.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        files_per_batch: int = 10_000,
        layouts: Mapping[str, TimePartitionLayout] | None = None,
    ):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self.files_per_batch = files_per_batch
        self._home = Folder(spark, folder)
        self._layouts = dict(layouts or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def layout_of(self, name: str) -> TimePartitionLayout | None:
        if name not in self._layouts and f"{name}.json" in self._described:
            self._layouts[name] = TimePartitionLayout(
                **(self._home / LAYOUTS_DIR).read_note(f"{name}.json")
            )
        return self._layouts.get(name)

    @cached_property
    def _described(self) -> set[str]:
        return set((self._home / LAYOUTS_DIR).names(""))

    def stored(self, name: str) -> DataFrame:
        return self._read(self.spark.read, name)

    def declared(self, name: str, schema: StructType) -> DataFrame:
        # Partition discovery would add extra columns for folders such as region=north.
        return self._read(self.spark.read.schema(schema), name).selectExpr(
            *schema.names
        )

    def _read(self, reader: DataFrameReader, name: str) -> DataFrame:
        layout = self.layout_of(name)
        hint = self.focus_of(name)
        if layout is None:
            return reader.parquet(self.path(name))
        period = (
            hint.period
            if hint and hint.column.lower() == layout.column.lower()
            else None
        )
        return layout.read(
            reader, Folder(self.spark, self.path(name), self._home), period
        )

    def checked(self, name: str) -> DataFrame:
        """Validate and read a table. Parquet reads missing columns as null, which reports show as plausible zeros."""
        require_columns(name, self.stored(name).schema, SOURCE_TABLES[name])
        return self.table(name)

    def stream(self, name: str) -> DataFrame:
        """Stream a table's files as they arrive. Files must appear atomically and never be modified."""
        if not self._home.exists():
            raise FileNotFoundError(f"there is no source folder {self.folder}")
        reader = self.spark.readStream.schema(self.schema_of(name))
        reader = reader.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        # The file source accepts a folder or a glob but not a single file; this glob matches a file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
