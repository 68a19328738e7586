"""A streaming source that uses a table's entry timestamps as offsets and emits one row per offset range.

Spark checkpoints each offset before running the micro-batch, so a failed range is replayed and a restarted query
resumes where the last range ended. The table data itself is fetched in parallel by Spark's native readers, from any
source they support, and never passes through Python.
"""

import hashlib
import sys
import threading
from collections.abc import Iterator
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

OFFSET_KEY = "entered_until"

_registration_lock = threading.Lock()
_REGISTERED_SETTING = "spark.wardbook.entryRanges.registered"


def read_ranges(
    spark: SparkSession, checkpoint_path: str, **options: object
) -> DataFrame:
    """Open an ``EntryRangeDataSource`` dedicated to the stream checkpointed at ``checkpoint_path``.

    Spark keeps one set of worker settings per registered source, which each stream mutates without a lock. Streams
    that start concurrently can corrupt it for the rest of the session, so each registers its own source.
    """
    source_name = f"{EntryRangeDataSource.name()}_{hashlib.sha256(checkpoint_path.encode()).hexdigest()[:32]}"

    class PerStreamDataSource(EntryRangeDataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

    with _registration_lock:
        if not spark.conf.get(f"{_REGISTERED_SETTING}.{source_name}", None):
            spark.dataSource.register(PerStreamDataSource)
            spark.conf.set(f"{_REGISTERED_SETTING}.{source_name}", True)
        # Load under the lock so that all streams reuse one Python process for this step.
        return spark.readStream.format(source_name).options(**options).load()


class EntryRangeDataSource(DataSource):
    """A source of (``after``, ``until``) ranges as ISO timestamps. The first range has no lower bound.

    Offsets advance up to the ``until`` option. If ``zone`` is also set, they then track the current time in that
    time zone, lagging by ``delay_seconds``.
    """

    @classmethod
    def name(cls) -> str:
        return "wardbook_entry_ranges"

    def schema(self) -> str:
        return "after string, until string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        until = self.options.get("until")
        delay = timedelta(seconds=float(self.options.get("delay_seconds", 0)))
        return _RangeReader(
            datetime.fromisoformat(until) if until else datetime.min,
            self.options.get("zone"),
            delay,
        )


class _RangeReader(DataSourceStreamReader):
    def __init__(self, until: datetime, zone: str | None, delay: timedelta):
        self.until = until
        self.zone = zone
        self.delay = delay

    def initialOffset(self) -> dict:
        return {OFFSET_KEY: None}

    def latestOffset(self) -> dict:
        """Return the latest offset, which never decreases even if the clock moves backwards."""
        if self.zone:
            self.until = max(
                self.until,
                datetime.now(ZoneInfo(self.zone)).replace(tzinfo=None) - self.delay,
            )
        return {OFFSET_KEY: self.until.isoformat(timespec="microseconds")}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start[OFFSET_KEY], end[OFFSET_KEY]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
