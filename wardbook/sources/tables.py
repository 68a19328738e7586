"""Append-only and versioned tables for job output.

Both use ordinary Spark file writes to a hidden staging directory and commit with a single rename.
Writes are therefore atomic: an interrupted job leaves either the old or the new state, readers
never see a partial write, and data files are never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources.folders import Folder
from wardbook.sources.local import from_rows

_BATCH_PREFIX = "wardbook_batch="
_VERSION_PREFIX = "version="
_MANIFEST_FILE = "_contents.json"
_ROW_COUNT_FILE = "_rows.json"
_PENDING_SWAP = "_exchange"
_COMPLETED_SWAP = "_exchanged"
_UNPARTITIONED = ""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, Spark escapes with backslashes, trims whitespace and truncates timestamps to milliseconds.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for ``csv_writer`` output that maps fields by position and fails on malformed records."""
    return spark.read.format("csv").options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    # Quote single-column output, since a null would otherwise produce an empty line that readers skip.
    return df.write.format("csv").options(**_CSV_DIALECT, quoteAll=len(df.columns) == 1)


def write_and_count(df: DataFrame, folder: Folder) -> int:
    """Write ``df`` as Parquet and return the row count from the file footers."""
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path).count()


class AppendTable:
    """An append-only Parquet table whose writes are idempotent by batch ID.

    External readers can load the directory directly with ``spark.read.parquet``.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def batches(self, prefix: str = "") -> list[str]:
        """Return the sorted IDs of the batches in the table directory."""
        self._finish_exchange()
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.folder.names(_BATCH_PREFIX + prefix)
        ]

    def holds(self, batch_id: str) -> bool:
        """Return whether a batch was committed, even if it has since been swapped out."""
        return (
            self._home(batch_id).exists()
            or (self.folder / _COMPLETED_SWAP / batch_id).exists()
        )

    def rows_taken(self, batch_id: str) -> int | None:
        """Return a batch's row count, or ``None`` if it has not been committed."""
        batch_dir = self._home(batch_id)
        if not batch_dir.exists():
            return next(
                map(int, (self.folder / _COMPLETED_SWAP / batch_id).names("")), None
            )
        return (
            batch_dir.read_note(_ROW_COUNT_FILE)
            if (batch_dir / _ROW_COUNT_FILE).exists()
            else self.read([batch_id]).count()
        )

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all current batches by default."""
        spark = self.folder.spark
        paths = [
            self._home(batch_id).path
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else from_rows(spark, [], self.schema)
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` as ``batch_id``, unless that batch is already committed."""
        if not self.holds(batch_id):
            with self._home(batch_id).draft() as staging_dir:
                staging_dir.write_note(
                    _ROW_COUNT_FILE,
                    write_and_count(
                        _select_schema_columns(df, self.schema), staging_dir
                    ),
                )
                staging_dir.publish()

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], series: str | None = None
    ) -> None:
        """Append rows whose ``keys`` are not yet in the table. Keys must be unique and non-null.

        If the keys can occur in only one series of loads, pass ``series`` to scan just its batches.
        """
        prefix = f"{series or 'load'}+"
        series_batches = self.batches(prefix)
        existing_batches = series_batches if series else self.batches()
        if existing_batches:
            df = df.join(self.read(existing_batches), list(keys), "left_anti")
        batch_number = 1 + max(
            (int(batch_id.removeprefix(prefix)) for batch_id in series_batches),
            default=0,
        )
        with self._home(f"{prefix}{batch_number:06d}").draft() as staging_dir:
            if (
                write_and_count(_select_schema_columns(df, self.schema), staging_dir)
                or not existing_batches
            ):
                staging_dir.publish()

    def exchange(
        self,
        batch_ids: Sequence[str],
        df: DataFrame,
        batch_column: str,
        rows_per_file: int,
    ) -> None:
        """Replace the given batches with ``df``, partitioned into new batches by ``batch_column``.

        Replaced batches stay marked as committed, and their files are archived in the table's history. A single
        rename commits the swap. If the job stops while applying it, the next use of the table completes it.
        """
        with (self.folder / _PENDING_SWAP).draft() as staging_dir:
            writer = df.withColumnRenamed(
                batch_column, _BATCH_PREFIX.rstrip("=")
            ).write.partitionBy(_BATCH_PREFIX.rstrip("="))
            writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir.path)
            staging_dir.write_note(
                _MANIFEST_FILE,
                {batch_id: self.rows_taken(batch_id) for batch_id in batch_ids},
            )
            staging_dir.publish()
        self._finish_exchange()

    def _finish_exchange(self) -> None:
        pending_dir = self.folder / _PENDING_SWAP
        history_dir = self.folder.history()
        if not pending_dir.exists():
            return
        for batch_id, row_count in pending_dir.read_note(_MANIFEST_FILE).items():
            (self.folder / _COMPLETED_SWAP / batch_id / str(row_count)).create()
            if self._home(batch_id).exists():
                self._home(batch_id).move_to(history_dir / f"{_BATCH_PREFIX}{batch_id}")
        for name in pending_dir.names(_BATCH_PREFIX):
            (pending_dir / name).move_to(self.folder / name)
        pending_dir.move_to(history_dir / f"exchange-{uuid.uuid4().hex}")

    def _home(self, batch_id: str) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the directory of each partition, plus commit metadata (``marks``) set by writers."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


class VersionedTable:
    """A copy-on-write table in which each commit rewrites only the affected partitions.

    ``partition_by`` names a date or integer column. If it is not in the schema, ``partition_value`` is the
    SQL expression that derives it. Metadata in ``marks`` is committed atomically with the data, so a restarted
    job can check whether its write succeeded. If two writers commit concurrently, the later one fails.

    Unless ``is_small`` is set, rows are rebalanced by partition before writing to reduce the file count.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: str | None = None,
        partition_value: str | None = None,
        is_small: bool = False,
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value or partition_by
        self.is_small = is_small
        self._known: Version | None = None

    def version(self, number: int) -> Version:
        """Load a table version. Version 0 is the empty table before the first write."""
        return (
            Version(**self._home(number).read_note(_MANIFEST_FILE))
            if number
            else Version()
        )

    def current(self) -> Version:
        """Return the latest table version."""
        cached = self._known
        if (
            cached is None
            or self._home(cached.number + 1).exists()
            or not self._home(cached.number).exists()
        ):
            self._known = self.version(max(self._numbers(), default=0))
        return self._known

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) as a snapshot unaffected by later commits."""
        partition_paths = (version or self.current()).folders
        selected_partitions = (
            partition_paths.keys()
            if partitions is None
            else _format_partition_values(partitions) & partition_paths.keys()
        )
        if not selected_partitions:
            return from_rows(self.folder.spark, [], self.schema)
        reader = self._reader().schema(self.schema)
        paths = [
            (self.folder / partition_paths[partition]).path
            for partition in sorted(selected_partitions)
        ]
        if self.partition_by not in self.schema.names:
            return reader.load(paths)
        return _select_schema_columns(
            reader.option("basePath", self.folder.path).load(paths), self.schema
        )

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self.current().folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values = df.selectExpr(self.partition_value).distinct().collect()
        return _format_partition_values(value for (value,) in values)

    def replace(self, df: DataFrame, marks: Mapping[str, object] | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, self.current(), {}, marks)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions (default: all) and overwrite them with the result."""
        base = self.current()
        affected_partitions = (
            set(base.folders)
            if partitions is None
            else _format_partition_values(partitions)
        )
        unchanged_paths = {
            partition: path
            for partition, path in base.folders.items()
            if partition not in affected_partitions
        }
        self._publish(
            transform(self.read(affected_partitions, base)),
            base,
            unchanged_paths,
            marks,
        )

    def superseded(self) -> list[str]:
        """Return data paths referenced only by older versions, for a retention policy to expire."""
        latest = self.current()
        older_versions = [
            self.version(number) for number in self._numbers() if number < latest.number
        ]
        stale_paths = {
            path for version in older_versions for path in version.folders.values()
        } - set(latest.folders.values())
        history_dir = self.folder.history()
        archived_dirs = [history_dir / name for name in history_dir.names("")]
        archived_dirs = [
            data_dir
            for folder in archived_dirs
            for data_dir in [folder / name for name in folder.names("*=")] or [folder]
        ]
        unarchived_dirs = [self.folder / path for path in sorted(stale_paths)]
        return [
            folder.path
            for folder in unarchived_dirs + archived_dirs
            if folder.names("")
        ]

    def _numbers(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.folder.names(_VERSION_PREFIX)
        ]

    def _publish(
        self,
        df: DataFrame,
        base: Version,
        unchanged_paths: dict[str, str],
        marks: Mapping[str, object] | None,
    ) -> None:
        number = base.number + 1
        with self._home(number).draft() as staging_dir:
            written_paths = self._write(df, staging_dir, f"{_VERSION_PREFIX}{number}")
            if unexpected_partitions := sorted(
                written_paths.keys() & unchanged_paths.keys()
            ):
                raise ValueError(
                    f"the change gives rows to partitions that it did not read: {unexpected_partitions}"
                )
            version = Version(
                number, unchanged_paths | written_paths, base.marks | dict(marks or {})
            )
            staging_dir.write_note(_MANIFEST_FILE, asdict(version))
            staging_dir.publish()
        self._known = version

    def _write(
        self, df: DataFrame, staging_dir: Folder, version_path: str
    ) -> dict[str, str]:
        """Stage the data files and return the relative path each partition will have once committed."""
        df = _select_schema_columns(df, self.schema)
        if self.partition_by is None:
            self._writer(df).save(staging_dir.path)
            return {_UNPARTITIONED: version_path}
        df = df.withColumn(self.partition_by, F.expr(self.partition_value))
        if not self.is_small:
            df = df.hint("rebalance", self.partition_by)
        self._writer(df).partitionBy(self.partition_by).save(staging_dir.path)
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix): f"{version_path}/{name}"
            for name in staging_dir.names(prefix)
        }

    def _home(self, number: int) -> Folder:
        return self.folder / f"{_VERSION_PREFIX}{number}"

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class PublishedTable(VersionedTable):
    """A versioned table whose directory holds only current data, so external readers can load it directly.

    Superseded files are archived in the table's history right after each commit, so a read planned
    before a commit must not be executed after it.
    """

    def _publish(
        self,
        df: DataFrame,
        base: Version,
        unchanged_paths: dict[str, str],
        marks: Mapping[str, object] | None,
    ) -> None:
        # The previous writer may have stopped between committing and archiving.
        if self._home(base.number - 1).exists():
            self._set_aside(self.version(base.number - 1), base)
        super()._publish(df, base, unchanged_paths, marks)
        self._set_aside(base, self._known)

    def _set_aside(self, old_version: Version, new_version: Version) -> None:
        for path in set(old_version.folders.values()) - set(
            new_version.folders.values()
        ):
            if (self.folder / path).exists():
                (self.folder / path).move_to(self.folder.history() / path)


class CsvStagingArea(PublishedTable):
    """A staging area of CSV files with headers, where each load overwrites the previous one.

    Fields are read by position, and a malformed record fails the read. Strings, long numbers and
    microseconds round-trip losslessly. Null is written as an empty field and the empty string as ``""``;
    as in most CSV readers, both are read back as null unless ``keep_empty`` is set.
    """

    def __init__(self, folder: Folder, schema: StructType, keep_empty: bool = False):
        super().__init__(folder, schema)
        self.keep_empty = keep_empty

    def _reader(self) -> DataFrameReader:
        reader = csv_reader(self.folder.spark)
        # Spark reads unquoted empty fields and fields equal to nullValue as null. A random nullValue never matches.
        return (
            reader.option("nullValue", uuid.uuid4().hex) if self.keep_empty else reader
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return csv_writer(df)


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _format_partition_values(values: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}
