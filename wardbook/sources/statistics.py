"""File and database stores for the statistics table populated by the monthly loads."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.columns import conform_to_schema
from wardbook.operators.merge import latest_per_key, replace_by_key, update_where
from wardbook.schemas import FACILITY_STATS
from wardbook.sources.database import DatabaseTable
from wardbook.sources.folders import Folder
from wardbook.sources.tables import PublishedTable

ROW_KEY = ["facility_id", "year", "month", "snapshot_date"]


class Statistics(ABC):
    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows for all snapshot dates."""

    @abstractmethod
    def insert(self, report_df: DataFrame, snapshot_date: date) -> None:
        """Upsert a report into the given snapshot, keyed by facility and month."""

    @abstractmethod
    def update(
        self,
        report_df: DataFrame,
        snapshot_date: date,
        measures: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> int:
        """Update a snapshot's ``measures`` with ``update_where`` semantics and return the matched row count."""


class FileStatisticsStore(Statistics):
    """Parquet store partitioned by ``snapshot_date``. Each load reads and writes only its own partition."""

    def __init__(self, folder: Folder):
        self.table = PublishedTable(
            folder, FACILITY_STATS, partition_by="snapshot_date", is_small=True
        )

    def start_from(self, df: DataFrame) -> None:
        """Overwrite this store with a copy of an existing statistics table."""
        self.table.replace(
            df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, "snapshot_date"
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def insert(self, report_df: DataFrame, snapshot_date: date) -> None:
        updates_df = conform_to_schema(
            report_df, FACILITY_STATS, {"snapshot_date": F.lit(snapshot_date)}
        )
        self.table.rewrite(
            lambda existing_df: replace_by_key(existing_df, updates_df, ROW_KEY),
            [snapshot_date],
        )

    def update(
        self,
        report_df: DataFrame,
        snapshot_date: date,
        measures: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> int:
        keys_df = report_df.select(*keys, F.lit(snapshot_date).alias("snapshot_date"))
        if keys:
            matched_count = (
                self.table.read([snapshot_date])
                .join(keys_df, keys_df.columns, "left_semi")
                .count()
            )
        else:
            matched_count = (
                0 if keys_df.isEmpty() else self.table.read([snapshot_date]).count()
            )
        if matched_count:
            self.table.rewrite(
                lambda existing_df: update_where(
                    existing_df, report_df, measures, keys, order_by=order_by
                ),
                [snapshot_date],
            )
        return matched_count


class DatabaseStatisticsStore(Statistics):
    """Store backed by a database table with the columns of ``schemas.FACILITY_STATS``."""

    def __init__(self, table: DatabaseTable):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read().to(FACILITY_STATS)

    def insert(self, report_df: DataFrame, snapshot_date: date) -> None:
        self.table.replace_by_key(
            report_df.withColumn("snapshot_date", F.lit(snapshot_date)), ROW_KEY
        )

    def update(
        self,
        report_df: DataFrame,
        snapshot_date: date,
        measures: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> int:
        latest_df = latest_per_key(report_df, keys, order_by).select(
            *keys, *measures, F.lit(snapshot_date).alias("snapshot_date")
        )
        return self.table.update(latest_df, [*keys, "snapshot_date"])
