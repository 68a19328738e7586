"""Diff two large tables by descending a tree of digests over time ranges.

A range's digest is its row count and the sum of its row hashes, so it needs neither a key nor a sort order, and
duplicate rows are counted. Days are compared first, then the minutes of mismatched days, then hash buckets
(lanes) of mismatched minutes. Each level shuffles one digest per range and reads only the days that still differ.
Individual rows are compared only in the remaining buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import DAY, MICROSECOND, MINUTE, epoch_micros
from wardbook.functions.sql import named
from wardbook.operators.skew import shuffle_partitions
from wardbook.schemas import BIGINT, columns
from wardbook.sources.local import collect_if_small, from_rows

# Maximum number of mismatched ranges to collect and broadcast per level.
MAX_RANGES = 200_000

_LANES = 64
_MINUTES = DAY // MINUTE
# Range width in hash buckets at each level of the tree, from coarsest to finest.
_WIDTHS = (_MINUTES * _LANES, _LANES, 1)
# Rows with a null timestamp are spread over a sentinel day earlier than any representable timestamp.
_UNDATED_DAY = -(1 << 30)
_MAX_SCAN_RANGES = 32
_COPIES_AT_ONCE = 100_000


@dataclass(frozen=True)
class Level:
    """The IDs of the mismatched ranges of one ``width``. ``rows`` is their total row count across both tables."""

    width: int
    ranges: Sequence[int]
    rows: int


class RangeComparison:
    """A null-safe comparison of two tables with the same schema, treated as multisets of rows.

    ``levels`` records how the search narrowed. If more than ``max_ranges`` differ at a level, the search stops and
    all rows of the coarser ranges are compared. A difference is missed only if 64-bit hashes cancel out.
    """

    def __init__(
        self,
        source: DataFrame,
        replica: DataFrame,
        time_column: str,
        max_ranges: int = MAX_RANGES,
    ):
        if source.dtypes != replica.dtypes:
            raise TypeError(
                f"the sides must have the same columns, but have {source.dtypes} and {replica.dtypes}"
            )
        self.columns = source.columns
        self.time_column = time_column
        self._both = source.withColumn("_side", F.lit(1)).union(
            replica.withColumn("_side", F.lit(-1))
        )
        self.levels: list[Level] = []
        for width in _WIDTHS:
            mismatches = collect_if_small(self._differing(width), max_ranges)
            if mismatches is not None:
                self.levels.append(
                    Level(
                        width,
                        sorted(row[0] for row in mismatches),
                        sum(row[1] for row in mismatches),
                    )
                )
            if not mismatches:
                break

    def differences(self) -> DataFrame:
        """Return each distinct row whose count differs between tables, with ``source_copies`` and ``held_copies``."""
        count_exprs = named(
            source_copies="count_if(_side > 0)", held_copies="count_if(_side < 0)"
        )
        return (
            self._suspects()
            .groupBy(self.columns)
            .agg(*count_exprs)
            .filter("source_copies <> held_copies")
        )

    def _differing(self, width: int) -> DataFrame:
        """Find the mismatched ranges. The tables are summed with opposite signs, so matching digests cancel out."""
        digest_exprs = named(
            rows="count(*)",
            count="sum(_side)",
            hashes="sum(_side * CAST(_hash AS DECIMAL(19)))",
        )
        digests_df = (
            self._suspects()
            .groupBy(_floor_div(F.col("_lane"), width))
            .agg(*digest_exprs)
        )
        return digests_df.filter("count <> 0 OR hashes <> 0").drop("count", "hashes")

    def _suspects(self) -> DataFrame:
        """Return the rows of both tables in the ranges that still differ, each with its hash and bucket."""
        minute = _floor_div(epoch_micros(self.time_column), MINUTE // MICROSECOND)
        minute = F.coalesce(
            minute, F.expr(f"{_UNDATED_DAY * _MINUTES} + pmod(_hash >> 32, {_MINUTES})")
        )
        df = self._both.withColumn("_hash", row_hash(self.columns))
        df = df.withColumn("_lane", minute * _LANES + F.pmod("_hash", F.lit(_LANES)))
        if not self.levels:
            return df
        level = self.levels[-1]
        ranges_df = from_rows(
            df.sparkSession, zip(level.ranges), columns(_range=BIGINT)
        )
        df = df.filter(
            self._covering(
                sorted(
                    {range_id * level.width // _WIDTHS[0] for range_id in level.ranges}
                )
            )
        )
        return df.join(
            F.broadcast(ranges_df),
            _floor_div(F.col("_lane"), level.width) == F.col("_range"),
            "left_semi",
        )

    def _covering(self, days: list[int]) -> str:
        """Build a compact pushdown predicate on the time column that covers ``days`` and skips the widest gaps."""
        time_column = self.time_column
        real_days = [day for day in days if day != _UNDATED_DAY]
        gaps = sorted(
            (gap for gap in pairwise(real_days) if gap[1] - gap[0] > 1),
            key=lambda gap: gap[0] - gap[1],
        )
        edges = sorted(
            [
                *real_days[:1],
                *(day for gap in gaps[: _MAX_SCAN_RANGES - 1] for day in gap),
                *real_days[-1:],
            ]
        )
        format_midnight = "CAST(date_from_unix_date({}) AS TIMESTAMP_NTZ)".format
        day_ranges = zip(edges[::2], edges[1::2], strict=True)
        predicates = [
            f"{time_column} >= {format_midnight(first)} AND {time_column} < {format_midnight(last + 1)}"
            for first, last in day_ranges
        ]
        return " OR ".join(
            [
                *predicates,
                f"{time_column} IS NULL" if len(real_days) < len(days) else "false",
            ]
        )


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def row_hash(names: Sequence[str]) -> Column:
    """Hash the columns with their null flags. Spark's hash skips nulls, so alone it cannot tell which one is null."""
    return F.xxhash64(*names, *(F.isnull(name) for name in names))


def replicate_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in column ``copies``, then drop that column. Large counts are split across tasks."""
    chunk_starts = F.expr(f"explode(sequence(1, {copies}, {_COPIES_AT_ONCE}))")
    chunks_df = rows.filter(f"{copies} > 0").withColumn("_first", chunk_starts)
    chunks_df = chunks_df.repartition(
        shuffle_partitions(rows.sparkSession), row_hash(chunks_df.columns)
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_AT_ONCE - 1}, {copies})))"
    )
    return chunks_df.withColumn("_copy", copy_numbers).drop(copies, "_first", "_copy")
