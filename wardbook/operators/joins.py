"""Joins that have no built-in Spark operator. None of them builds a per-key Cartesian product."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import interval_literal
from wardbook.functions.sql import named
from wardbook.operators.ordered import last_before, with_running_aggregates, sum_before


def scalar_lookup(
    df: DataFrame, master_df: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Look up ``value_column`` in ``master_df`` by key. No match gives null; multiple matches raise an error."""
    lookup_df = master_df.groupBy(key).agg(
        F.expr(f"max({value_column}) AS {value_column}"), F.expr("count(*) AS _entries")
    )
    duplicate_key_error = f"raise_error(concat('the master table holds {key} ', {key}, ' more than once'))"
    joined_df = df.join(lookup_df, key, "left")
    return joined_df.withColumn(
        value_column, F.expr(f"if(_entries > 1, {duplicate_key_error}, {value_column})")
    ).drop("_entries")


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance: timedelta,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each distinct row to the latest event for its key at, or up to ``tolerance`` before, the row's time.

    Event columns are null if there is no match. Timestamp ties go to the event with the greatest column values.
    """
    row_columns = [name for name in df.columns if name not in keys]
    event_columns = [name for name in events_df.columns if name not in keys]
    event_structs_df = events_df.dropna(subset=[*keys, event_time]).selectExpr(
        *keys, f"{event_time} AS _at", f"struct({', '.join(event_columns)}) AS _event"
    )
    row_structs_df = df.selectExpr(
        *keys, f"{row_time} AS _at", f"struct({', '.join(row_columns)}) AS _row"
    )
    timeline_df = event_structs_df.unionByName(row_structs_df, allowMissingColumns=True)
    # Events have a null _row, so they sort before input rows with the same timestamp.
    order_by = ["_at", "_row"]

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, *order_by).agg(*named(_event="max(_event)"))

    matched_df = with_running_aggregates(
        timeline_df,
        keys,
        order_by,
        {"_event": last_before(F.col("_event"))},
        deduplicate,
        census,
    )
    within_tolerance = F.col(f"_event.{event_time}") >= F.col("_at") - interval_literal(
        tolerance
    )
    return (
        matched_df.filter("_row IS NOT NULL")
        .withColumn("_event", F.when(within_tolerance, F.col("_event")))
        .select(*keys, "_row.*", "_event.*")
        .select(*df.columns, *event_columns)
    )


def interval_sums(
    intervals_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    point_time: str,
    measures: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """For each distinct interval, sum ``measures`` over the points with the same key within ``bounds``, inclusive.

    Each sum is the running total at the interval's end minus the total at its start, so the cost stays linear
    however many intervals overlap. An interval that has a null bound or ends before it starts gets zeros.
    """
    start, end = bounds
    interval_columns = [name for name in intervals_df.columns if name not in keys]
    endpoints_df = intervals_df.selectExpr(
        *keys,
        f"struct({', '.join(interval_columns)}) AS _row",
        f"stack(2, {start}, -1, {end}, 1) AS (_at, _sign)",
    )
    valid_points_df = points_df.dropna(subset=[*keys, point_time]).selectExpr(
        *keys, f"{point_time} AS _at", "0 AS _sign", *measures
    )
    timeline_df = valid_points_df.unionByName(endpoints_df, allowMissingColumns=True)
    order_by = ["_at", "_sign", "_row"]

    def aggregate_ties(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, *order_by).agg(
            *named(**{name: f"sum({name})" for name in measures})
        )

    aggregates = {name: sum_before(F.col(name)) for name in measures}
    totals_df = with_running_aggregates(
        timeline_df, keys, order_by, aggregates, aggregate_ties, census
    ).filter("_sign <> 0")
    sum_exprs = [
        F.expr(f"sum(if(_row.{start} <= _row.{end}, _sign * {name}, 0)) AS {name}")
        for name in measures
    ]
    return (
        totals_df.groupBy(*keys, *(f"_row.{name}" for name in interval_columns))
        .agg(*sum_exprs)
        .select(*intervals_df.columns, *measures)
    )
