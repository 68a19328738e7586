"""Skew-tolerant running totals and previous/next values per key.

A plain window sorts all rows of a key in one task, which fails when a hot key, such as the ID shared
by unidentified patients, accounts for much of the table. ``with_running_aggregates`` splits hot keys into
equally sized range partitions and gives each one a summary of the preceding and following ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.skew import hot_key_predicate, shuffle_partitions
from wardbook.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_SIDE_COLUMN = "_side"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over either the preceding or the following rows with the same key."""

    value: Column
    adds: bool
    looks_back: bool

    def over(self, name: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Aggregate column ``name`` over the preceding or following rows, excluding the current row."""
        sort_order = (
            order_by if self.looks_back else [F.desc(column) for column in order_by]
        )
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.adds:
            return F.coalesce(F.sum(name).over(window), F.lit(0))
        return F.last(name, ignorenulls=True).over(window)

    def summary(self, name: str, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of column ``name`` for a whole range of rows."""
        if self.adds:
            return F.expr(f"sum({name}) AS {name}")
        agg_function = "max_by" if self.looks_back else "min_by"
        return F.expr(
            f"{agg_function}({name}, if({name} IS NULL, NULL, struct({', '.join(order_by)}))) AS {name}"
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, adds=True, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the following rows; 0 for the last row."""
    return RunningAggregate(value, adds=True, looks_back=False)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` from the preceding rows."""
    return RunningAggregate(value, adds=False, looks_back=True)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null ``value`` from the following rows."""
    return RunningAggregate(value, adds=False, looks_back=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Null is treated as a regular key. ``order_by`` should be unique within a key; ``combine`` is an
    aggregation that merges any ties first. Non-hot keys are shuffled once for both steps.
    ``census`` is a cheaper DataFrame with a similar key distribution, used to detect hot keys.
    """
    return with_running_aggregates_split(
        hot_key_predicate(df if census is None else census, keys),
        df,
        keys,
        order_by,
        aggregates,
        combine,
    )


def with_running_aggregates_split(
    is_hot_key: Column | None,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Like ``with_running_aggregates``, with a precomputed hot key predicate that may use a subset of ``keys``."""

    def prepare_inputs(subset_df: DataFrame) -> DataFrame:
        return (combine(subset_df) if combine else subset_df).withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )

    def aggregate_in_single_window(subset_df: DataFrame) -> DataFrame:
        return _aggregate_over_window(
            prepare_inputs(subset_df.repartition(*keys) if combine else subset_df),
            keys,
            order_by,
            aggregates,
        )

    if is_hot_key is None:
        return aggregate_in_single_window(df)
    return aggregate_in_single_window(df.filter(~is_hot_key)).unionByName(
        _aggregate_in_ranges(
            prepare_inputs(df.filter(is_hot_key)), keys, order_by, aggregates
        )
    )


def _aggregate_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries come from random sampling, so materialize the partition IDs before reading them twice.
    partitioned_df = df.repartitionByRange(
        2 * shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    ranges_df = materialize(
        partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id()), "hot-ranges"
    )
    summaries_df = ranges_df.groupBy(*keys, _RANGE_COLUMN).agg(
        *(agg.summary(name, order_by) for name, agg in aggregates.items())
    )
    # Pad each range with two sentinel rows that hold the aggregates of all preceding and following ranges.
    sentinels_df = _aggregate_over_window(
        summaries_df, keys, [_RANGE_COLUMN], aggregates
    ).withColumn(_SIDE_COLUMN, F.expr("explode(array(-1, 1))"))
    padded_df = ranges_df.withColumn(_SIDE_COLUMN, F.lit(0)).unionByName(
        sentinels_df, allowMissingColumns=True
    )
    return (
        _aggregate_over_window(
            padded_df, [_RANGE_COLUMN, *keys], [_SIDE_COLUMN, *order_by], aggregates
        )
        .filter(f"{_SIDE_COLUMN} = 0")
        .drop(_RANGE_COLUMN, _SIDE_COLUMN)
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(name, keys, order_by) for name, agg in aggregates.items()}
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within the key, and ``group_size``, the key's row count."""
    aggregates = {"position": sum_before(F.lit(1)), "group_size": sum_after(F.lit(1))}
    return with_running_aggregates(
        df, keys, order_by, aggregates, census=census
    ).withColumns(
        {
            "position": F.expr("position + 1"),
            "group_size": F.expr("position + 1 + group_size"),
        }
    )
