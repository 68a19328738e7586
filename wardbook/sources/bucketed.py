"""Parquet tables bucketed by join key so they can be joined without a shuffle."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources.folders import Folder

_LOAD_NAME_COLUMN = "load_name"


@dataclass(frozen=True)
class Partition:
    """A partition directory and its ``values``: the load name and the value of each partition column."""

    values: dict[str, str]
    folder: Folder

    @property
    def load(self) -> str:
        return self.values[_LOAD_NAME_COLUMN]

    def declaration(self) -> str:
        partition_spec = ", ".join(
            f"{column} = {_text(value)}" for column, value in self.values.items()
        )
        return f"PARTITION ({partition_spec}) LOCATION {_text(self.folder.path)}"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by ``partition_by`` and bucketed by ``keys``.

    Partition values must be non-null strings without special characters. Each load writes its own directories
    under ``root``, and only the files need to persist. Spark reads bucketing metadata only from its catalog,
    so reads register an external table if needed.
    """

    root: Folder
    name: str
    schema: StructType
    partition_by: Sequence[str]
    keys: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, load_folder: Folder) -> None:
        """Write a load with one file per partition and bucket, splitting files that would be too large."""
        bucket_id = F.pmod(F.hash(*self.keys), F.lit(self.buckets)).alias("_bucket")
        with_bucket_df = df.select(*self.schema.names, *self.partition_by, bucket_id)
        writer = (
            with_bucket_df.hint("rebalance", *self.partition_by, "_bucket")
            .drop("_bucket")
            .write
        )
        writer = (
            writer.partitionBy(*self.partition_by)
            .bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        temp_table = f"wardbook_load_{uuid.uuid4().hex}"
        try:
            writer.saveAsTable(
                temp_table, format="parquet", path=(load_folder / self.name).path
            )
        finally:
            self.root.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def parts(
        self, name: str, load_folder: Folder, **partition_filters: str
    ) -> list[Partition]:
        """List a load's partitions, pruning directories that do not match the optional ``partition_filters``."""
        partitions = [Partition({_LOAD_NAME_COLUMN: name}, load_folder / self.name)]
        for column in self.partition_by:
            partitions = [
                Partition(
                    partition.values | {column: dir_name.partition("=")[2]},
                    partition.folder / dir_name,
                )
                for partition in partitions
                for dir_name in partition.folder.names(
                    f"{column}={partition_filters.get(column, '')}"
                )
            ]
        return partitions

    def read(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read the given partitions through the catalog so Spark can use a bucketed scan."""
        spark = self.root.spark
        partition_columns = [_LOAD_NAME_COLUMN, *self.partition_by]
        table_ddl = (
            f"({self.schema.toDDL()}, {', '.join(f'{column} STRING' for column in partition_columns)}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_columns)}) CLUSTERED BY ({', '.join(self.keys)})"
            f" SORTED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS LOCATION {_text(self.root.path)}"
        )
        table_name = f"wardbook_{self.name}_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        if partitions:
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition.declaration() for partition in partitions)}"
            )
        partition_filter = F.concat_ws("/", *partition_columns).isin(
            ["/".join(partition.values.values()) for partition in partitions]
        )
        return (
            spark.table(table_name).filter(partition_filter).select(self.schema.names)
        )


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
