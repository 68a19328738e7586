"""Time-partitioned Parquet tables, with partition pruning to a job's period."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from wardbook.functions.periods import DAY, Period, month_start
from wardbook.functions.text import validate_identifier
from wardbook.schemas import ENTRY_TIME_COLUMN
from wardbook.sources.folders import Folder
from wardbook.sources.tables import NULL_PARTITION

_TIME_UNITS = ("year", "month", "day")


@dataclass(frozen=True)
class TimePartitionLayout:
    """The layout of a table partitioned on ``column``, with one partition per calendar ``unit``.

    ``keys`` are the partition columns. Their values, joined by hyphens, form the partition's start date or a prefix
    of it, as in ``month=2024-01``, ``day=2024-01-15`` or ``year=2024/month=1``. Rows without a date go in the null
    partition. Partitions with unrecognized values are always read.
    """

    column: str = ENTRY_TIME_COLUMN
    unit: str = "month"
    keys: Sequence[str] = ("folder_date",)

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        if self.unit not in _TIME_UNITS or len(self.keys) not in (1, self._depth):
            raise ValueError(
                f"the unit must be one of {_TIME_UNITS}, under one key or under one for each level down to it"
            )
        for name in (self.column, *self.keys):
            validate_identifier(name)

    @property
    def _depth(self) -> int:
        return _TIME_UNITS.index(self.unit) + 1

    def read(
        self, reader: DataFrameReader, table: Folder, period: Period | None
    ) -> DataFrame:
        """Read the partitions that overlap ``period`` (all if ``None``) and drop the derived partition columns.

        Spark lists every file before it prunes partitions, so it is given only the relevant top-level
        partition paths. A partition filter then prunes the lower levels.
        """
        derived_cols = [key for key in self.keys if key != self.column]
        if period is None:
            return reader.parquet(table.path).drop(*derived_cols)
        names = table.names(f"{self.keys[0]}=")
        # If no partition matches, one is still needed for schema inference.
        paths = [
            (table / name).path
            for name in [name for name in names if self._may_hold(name, period)]
            or names[:1]
        ]
        df = (
            reader.option("basePath", table.path).parquet(*paths)
            if paths
            else reader.parquet(table.path)
        )
        # An empty table may have no partition folders.
        return (
            df.filter(self._overlaps(period)).drop(*derived_cols)
            if self.keys[0] in df.columns
            else df
        )

    def write(self, df: DataFrame, table: Folder) -> None:
        """Write a new table in this layout, sorting partitions by time to enable data skipping on short ranges."""
        if conflicts := sorted(
            {name.lower() for name in df.columns} & {key.lower() for key in self.keys}
        ):
            raise ValueError(f"the rows have columns of their own named {conflicts}")
        if len(self.keys) == 1:
            partition_exprs = [
                f"substring_index(string(to_date({self.column})), '-', {self._depth})"
            ]
        else:
            partition_exprs = [
                f"{unit}({self.column})" for unit in _TIME_UNITS[: self._depth]
            ]
        keyed_df = df.withColumns(
            dict(zip(self.keys, map(F.expr, partition_exprs), strict=True))
        )
        sorted_df = keyed_df.hint("rebalance", *self.keys).sortWithinPartitions(
            *self.keys, self.column
        )
        sorted_df.write.partitionBy(*self.keys).parquet(table.path)
        if not table.names(f"{self.keys[0]}="):
            # Write an empty file to preserve the schema of an empty table.
            df.limit(0).write.parquet(
                "/".join(
                    [table.path, *(f"{key}={NULL_PARTITION}" for key in self.keys)]
                )
            )

    def folders_of(self, period: Period) -> tuple[list[str], Period]:
        """Return the partition paths ``write`` uses for ``period`` and null dates, and the full period they cover."""
        starts = sorted(
            {
                self._first_day(period.first + DAY * offset)
                for offset in range(period.days)
            }
        )
        if len(self.keys) == 1:
            values = [
                ["-".join(start.isoformat().split("-")[: self._depth])]
                for start in starts
            ]
        else:
            values = [start.timetuple()[: self._depth] for start in starts]
        values.append([NULL_PARTITION] * len(self.keys))
        paths = [
            "/".join(
                f"{key}={value}" for key, value in zip(self.keys, parts, strict=True)
            )
            for parts in values
        ]
        end = (
            period.last + DAY
            if self.unit == "day"
            else month_start(starts[-1], 12 if self.unit == "year" else 1)
        )
        return paths, Period(starts[0], end - DAY)

    def _first_day(self, day: date) -> date:
        return date(*(*day.timetuple()[: self._depth], 1, 1)[:3])

    def _may_hold(self, name: str, period: Period) -> bool:
        partition_value = name.partition("=")[2]
        if not re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}){0,2}", partition_value):
            return partition_value != NULL_PARTITION
        start = tuple(map(int, partition_value.split("-")))[: self._depth]
        return (
            period.first.timetuple()[: len(start)]
            <= start
            <= period.last.timetuple()[: len(start)]
        )

    def _overlaps(self, period: Period) -> Column:
        partition_value = F.concat_ws("-", *self.keys)
        has_date_format = partition_value.rlike(
            f"^[0-9]{{4}}(-[0-9]{{1,2}}){{{self._depth - 1},2}}$"
        )
        earliest = self._first_day(period.first)
        in_period = F.coalesce(
            partition_value.try_cast("date").between(earliest, period.last), F.lit(True)
        )
        return F.col(self.keys[0]).isNotNull() & (in_period | ~has_date_format)
