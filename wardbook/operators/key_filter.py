"""Prefilter a large table by another table's join keys before either is shuffled.

A fixed-size Bloom filter saturates as the key count grows, until it filters nothing. This one is sized from the
key count, which keeps the false positive rate at about 0.1%. It is split into shards that each fit within the
broadcast threshold. If an executor cannot hold all the shards, they are grouped by ranges of the first key, and
each group is applied to a scan of only that range. If the input is so poorly clustered that those scans would
cost more than the shuffle they save, the filter is skipped and all rows pass.

This is a blocked Bloom filter: each block is a row of eight words, and a key sets one bit per word (Putze, Sanders
and Singler, 2007). Building and probing are therefore an integer aggregation and join that run in generated code.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardbook.functions.sql import named
from wardbook.operators.merge import union_all
from wardbook.operators.skew import broadcast_threshold, fits_broadcast, lookup_join
from wardbook.sources.scratch import materialize

SHARDS_PER_SCAN = 16
# Maximum read amplification: the average number of times a row may be read across all scans.
MAX_READS = 8

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
# Size of one block in a broadcast table, including its words, its index and the table's overhead.
_BLOCK_BYTES = 112
_DISTINCT_KEYS = "approx_count_distinct(_hash)"


@dataclass(frozen=True)
class Scan:
    """One pass over the rows whose first key is within ``bounds``. Each shard is a range of block indices."""

    bounds: tuple[int, int] | None
    blocks: int
    shards: Sequence[range]


class KeyFilter:
    """A Bloom filter on the ``keys`` of ``build_df``, in shards of ``shard_bytes``. Keys with a null never match."""

    def __init__(
        self,
        build_df: DataFrame,
        keys: Sequence[str],
        shard_bytes: int,
        shards_per_scan: int = SHARDS_PER_SCAN,
    ):
        self.keys = list(keys)
        self._types = [build_df.schema[key].dataType for key in keys]
        self._is_keyed = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        self._shard_blocks = max(shard_bytes // _BLOCK_BYTES, 1)
        self._shards_per_scan = shards_per_scan
        self._hashes = self._hashed(build_df).select(self.keys[0], "_hash")
        key_count = self._hashes.selectExpr(_DISTINCT_KEYS).first()[0]
        if key_count > _KEYS_PER_BLOCK * self._shard_blocks:
            self._hashes = materialize(
                self._hashes.distinct().sortWithinPartitions(self.keys[0]), "key-hashes"
            )
        self.scans = [
            scan
            for bounds, keys_in_range in self._ranges(key_count)
            for scan in self._scans(bounds, keys_in_range)
        ]

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return (
            union_all([df.limit(0), *self._scanned(df, "NOT _ruled_out")])
            if self._pays_on(df)
            else df
        )

    def divided(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match and rows that definitely do not."""
        if not self._pays_on(df):
            return df, df.limit(0)
        in_any_range = reduce(
            or_, (self.within(scan.bounds) for scan in self.scans), F.lit(False)
        )
        rejected_dfs = [
            df.filter(~(self._is_keyed & in_any_range)),
            *self._scanned(df, "_ruled_out"),
        ]
        return union_all(
            [df.limit(0), *self._scanned(df, "NOT _ruled_out")]
        ), union_all(rejected_dfs)

    def within(self, bounds: tuple[int, int] | None) -> Column:
        """Build a range predicate directly on the first key so that it can be pushed down to the file scan."""
        return F.col(self.keys[0]).between(*bounds) if bounds else F.lit(True)

    def _pays_on(self, df: DataFrame) -> bool:
        """Check that read amplification is within ``MAX_READS``. A scan reads every partition its bounds overlap."""
        if len(self.scans) <= MAX_READS or self.scans[0].bounds is None:
            return len(self.scans) <= MAX_READS
        stats_exprs = named(
            least=f"min({self.keys[0]})", most=f"max({self.keys[0]})", size="count(*)"
        )
        scan_bounds = F.lit([list(scan.bounds) for scan in self.scans])
        read_count = F.size(
            F.filter(
                scan_bounds,
                lambda bounds: (bounds[0] <= F.col("most"))
                & (bounds[1] >= F.col("least")),
            )
        )
        partition_stats_df = df.groupBy(F.spark_partition_id()).agg(*stats_exprs)
        return (
            partition_stats_df.select(
                F.sum((read_count - MAX_READS) * F.col("size"))
            ).first()[0]
            or 0
        ) <= 0

    def _scanned(self, df: DataFrame, predicate: str) -> list[DataFrame]:
        """Filter ``df`` once per scan. Multiple scans are materialized in turn to hold one scan's shards at a time."""
        if [df.schema[key].dataType for key in self.keys] != self._types:
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )
        scan_dfs = [
            self._probed(self._hashed(df), scan)
            .filter(predicate)
            .drop("_hash", "_ruled_out")
            for scan in self.scans
        ]
        return (
            [materialize(scan_df, "sifted") for scan_df in scan_dfs]
            if len(scan_dfs) > 1
            else scan_dfs
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_keyed).withColumn("_hash", F.xxhash64(*self.keys))

    def _ranges(self, key_count: int) -> list[tuple[tuple[int, int] | None, int]]:
        """Split the first key into ranges that each fit about one scan, and return their bounds and key counts."""
        first_key = F.col(self.keys[0])
        num_ranges = math.ceil(
            1.15
            * key_count
            / (_KEYS_PER_BLOCK * self._shard_blocks * self._shards_per_scan)
        )
        if num_ranges < 2 or not isinstance(
            self._hashes.schema[0].dataType, IntegralType
        ):
            return [(None, key_count)]
        percentiles = [i / num_ranges for i in range(1, num_ranges)]
        min_key, split_points, max_key = self._hashes.select(
            F.min(first_key),
            F.percentile_approx(first_key, percentiles),
            F.max(first_key),
        ).first()
        edges = sorted({min_key - 1, *split_points, max_key})
        bounds = [(lower + 1, upper) for lower, upper in pairwise(edges)]
        range_index = F.size(
            F.filter(F.lit(edges[1:]), lambda upper: upper < first_key)
        )
        counts_by_range = dict(
            self._hashes.groupBy(range_index).agg(F.expr(_DISTINCT_KEYS)).collect()
        )
        return [
            (bounds[index], keys_in_range)
            for index, keys_in_range in sorted(counts_by_range.items())
        ]

    def _scans(self, bounds: tuple[int, int] | None, key_count: int) -> Iterator[Scan]:
        """Plan the scans for a range: usually one, or several if a single first-key value exceeds a scan's capacity."""
        blocks = range(math.ceil(key_count / _KEYS_PER_BLOCK))
        shards = (
            blocks[start : start + self._shard_blocks]
            for start in blocks[:: self._shard_blocks]
        )
        return (
            Scan(bounds, len(blocks), batch)
            for batch in batched(shards, self._shards_per_scan)
        )

    def _probed(self, df: DataFrame, scan: Scan) -> DataFrame:
        block_index = F.pmod(F.xxhash64("_hash"), F.lit(scan.blocks))
        bit_masks = {
            f"_word{word}": f"(1L << int((_hash >>> {6 * word}) & 63))"
            for word in range(_WORDS_PER_BLOCK)
        }
        word_exprs = named(
            **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
        )
        any_bit_unset = F.expr(
            " OR ".join(f"{word} & {mask} = 0" for word, mask in bit_masks.items())
        )
        df = df.filter(
            self.within(scan.bounds)
            & block_index.between(scan.shards[0][0], scan.shards[-1][-1])
        )
        df = df.withColumn("_ruled_out", F.lit(False))
        for block_range in scan.shards:
            shard_hashes_df = self._hashes.filter(
                self.within(scan.bounds)
                & block_index.between(block_range[0], block_range[-1])
            )
            shard_df = shard_hashes_df.groupBy(block_index.alias("_block")).agg(
                *word_exprs
            )
            probed_df = df.join(
                F.broadcast(shard_df),
                (block_index == F.col("_block")) & any_bit_unset,
                "left",
            )
            df = probed_df.withColumn(
                "_ruled_out", F.expr("_ruled_out OR _block IS NOT NULL")
            ).drop(*shard_df.columns)
        return df


def prefilter_by_keys(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``build_df``, plus any false positives, without shuffling ``df``.

    ``df`` should be roughly sorted by the first key, such as a sequential ID. No broadcast exceeds the
    session's threshold, and all rows are returned if broadcasting is disabled. If the keys themselves fit
    within the threshold, a broadcast semi join is used instead of a Bloom filter.
    """
    threshold = broadcast_threshold(df.sparkSession)
    build_df = build_df.select(*keys)
    if threshold <= 0:
        return df
    if fits_broadcast(build_df):
        return df.join(F.broadcast(build_df), list(keys), "left_semi").select(
            df.columns
        )
    return KeyFilter(build_df, keys, threshold).passing(df)


def semi_join(df: DataFrame, build_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose keys occur in ``build_df``, shuffling few unmatched rows and no hot keys."""
    matched_df = lookup_join(
        prefilter_by_keys(df, build_df, keys),
        build_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    return matched_df.select(df.columns)
