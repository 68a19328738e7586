"""Shared support for streaming jobs: checkpoint recovery and exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager, nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.sql import named
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import replace_by_key
from wardbook.sources.scratch import materialized
from wardbook.sources.source import ParquetSource
from wardbook.sources.tables import VersionedTable

# State with a row per stay or outcome outgrows the heap, so it is kept in RocksDB.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LAST_BATCH_KEY = "last_batch"
_stream_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables as files arrive in a source directory.

    No watermarks are used: entry timestamps may be weeks late or years ahead, and no row may be dropped.
    Spark replays the last micro-batch after a failure, so ``apply`` must be idempotent.
    """

    job_id: str
    default_settings: Mapping[str, str] = {}
    # Whether to materialize each micro-batch before ``apply``. Stateful queries require this because each
    # partition must commit its state exactly once, even if ``apply`` reads the batch repeatedly or partially.
    stores_changes = True
    # Number of state store partitions, fixed at the first start. Defaults to the shuffle partition count.
    state_partitions: int | None = None

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        self.spark = source.spark
        self.source = source
        self.warehouse = warehouse

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame. Aggregations emit only the groups updated by each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. ``batch_id`` is stable across replays."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Resume from the checkpoint with ``every`` as the trigger interval, or with ``availableNow`` if omitted."""
        settings = {
            key: value
            for key, value in self.default_settings.items()
            if not self.spark.conf.get(key, None)
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = f"{query_id.result()}-{batch_number:09d}"
            with (
                materialized(batch_df, "changes")
                if self.stores_changes
                else nullcontext(batch_df)
            ) as df:
                self.apply(df, batch_id)

        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.warehouse.checkpoint(self.job_id).path)
            .trigger(**trigger)
        )
        with _override_startup_config(self.spark, settings):
            query = writer.foreachBatch(process_batch).start()
        query_id.set_result(query.id)
        return query

    def drain(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas partial aggregation combines
    them before the shuffle. In a stream, ``current_timestamp()`` is the micro-batch timestamp, even on replay.
    """
    grouped = stream_df.selectExpr("*", "current_timestamp() AS _arrived_at").groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(*named(_is_new="min(_arrived_at) = max(_arrived_at)"))
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert(table: VersionedTable, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` into ``table`` by ``keys``. The keys must determine the partition."""
    if partitions := table.partitions_of(updates_df):
        table.rewrite(
            lambda existing_df: replace_by_key(existing_df, updates_df, keys),
            partitions,
        )


def accumulate_counts(
    table: VersionedTable, counts_df: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Add ``counts_df`` to the stored totals, unless this micro-batch has already been applied."""
    if table.current().marks.get(_LAST_BATCH_KEY) == batch_id:
        return
    sum_exprs = {
        name: f"sum({name})" for name in table.schema.names if name not in keys
    }
    table.rewrite(
        lambda existing_df: existing_df.unionByName(counts_df)
        .groupBy(*keys)
        .agg(*named(**sum_exprs)),
        table.partitions_of(counts_df),
        marks={_LAST_BATCH_KEY: batch_id},
    )


@contextmanager
def _override_startup_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config while a query starts, which is when Spark copies it."""
    with _stream_start_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
