"""Hot key detection and skew-tolerant joins."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key with fewer rows than this is never worth special handling.
MIN_HOT_ROWS = 20_000
# Maximum number of hot keys, which bounds the data collected and broadcast for them.
MAX_HOT_KEYS = 20_000
# Target rows per task. A task that chains several aggregations and windows buffers its rows once per operator.
ROWS_PER_TASK = 250_000

_BUCKETS_PER_CANDIDATE = 16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _heavy_buckets(
    rows: DataFrame, value_expr: str, one_in: int, min_rows: int
) -> tuple[int, str | None]:
    """Return the row count and a SQL predicate that matches every frequent value, with few false positives."""
    bucket_expr = f"pmod(hash({value_expr}), {one_in * _BUCKETS_PER_CANDIDATE})"
    histogram = rows.groupBy(F.expr(f"{bucket_expr} AS bucket")).count().toArrow()
    counts = histogram["count"].to_numpy()
    total_rows = int(counts.sum())
    heavy_bucket_ids = histogram["bucket"].to_numpy()[
        counts >= max(total_rows // one_in + 1, min_rows)
    ]
    return total_rows, (
        f"{bucket_expr} IN ({', '.join(map(str, heavy_bucket_ids))})"
        if len(heavy_bucket_ids)
        else None
    )


def _count_candidates(
    rows: DataFrame, value_expr: str, candidate_filter: str, min_count: int
) -> DataFrame:
    counts_df = (
        rows.filter(candidate_filter)
        .groupBy(F.expr(f"{value_expr} AS value"))
        .agg(F.expr("count(*) AS row_count"))
    )
    return counts_df.filter(f"row_count >= {min_count}")


def frequent_values(rows: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values whose frequency exceeds ``1 / one_in``, as ``value, row_count, total_rows``.

    The first pass counts rows in a fixed number of hash buckets. A frequent value makes its bucket frequent,
    so the second pass only counts the values in those buckets. The result is exact, although
    at most a sixteenth of the distinct values are shuffled.
    """
    total_rows, candidate_filter = _heavy_buckets(rows, column, one_in, min_rows=1)
    counts_df = _count_candidates(
        rows, column, candidate_filter or "false", total_rows // one_in + 1
    )
    return counts_df.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would each fill over half a shuffle partition, or ``None`` if there are none.

    Detection costs one scan of the key columns, plus a second if there are any candidates.
    """
    return _detect_hot_keys(rows, keys, shuffle_partitions(rows.sparkSession))[1]


def count_and_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and the ``hot_key_predicate``, computed from the same scan."""
    return _detect_hot_keys(rows, keys, shuffle_partitions(rows.sparkSession))


def _detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> tuple[int, Column | None]:
    """Return the row count and the ``hot_key_predicate`` for a shuffle into ``num_partitions`` partitions."""
    one_in = min(2 * num_partitions, MAX_HOT_KEYS)
    key_hash = f"xxhash64({', '.join(keys)})"
    total_rows, candidate_filter = _heavy_buckets(rows, key_hash, one_in, MIN_HOT_ROWS)
    if candidate_filter is None:
        return total_rows, None
    hot_keys = _count_candidates(
        rows, key_hash, candidate_filter, max(total_rows // one_in + 1, MIN_HOT_ROWS)
    ).collect()
    return total_rows, (
        F.expr(f"{key_hash} IN ({', '.join(f'{key.value}L' for key in hot_keys)})")
        if hot_keys
        else None
    )


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with as few shuffles as is safe. Its aggregations and windows must all group by ``keys``.

    Non-hot keys are shuffled once, after which all steps run within their partitions. Hot keys go through the
    same steps with a shuffle between them, so that each step reduces the data before the next.

    Spark would size tasks by their compressed input, which greatly underestimates the memory these steps need.
    Tasks are sized by row count instead, so a larger table gets more tasks rather than larger ones.
    """
    spark = rows.sparkSession
    total_rows, is_hot_key = _detect_hot_keys(rows, keys, shuffle_partitions(spark))
    num_tasks = math.ceil(total_rows / ROWS_PER_TASK)
    if num_tasks > shuffle_partitions(spark):
        _, is_hot_key = _detect_hot_keys(rows, keys, num_tasks)
    non_hot_df = rows if is_hot_key is None else rows.filter(~is_hot_key)
    if num_tasks > 1:
        transformed_df = transform(
            non_hot_df.repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism), *keys
            )
        )
    else:
        transformed_df = transform(non_hot_df.repartition(*keys))
    return (
        transformed_df
        if is_hot_key is None
        else transformed_df.unionByName(transform(rows.filter(is_hot_key)))
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has at most one row per key.

    Spark automatically broadcasts a table within the session's threshold. Above it, both sides are
    shuffled, except for rows with a hot key: these use a broadcast join against just the matching
    lookup rows, one per hot key. ``census`` is a cheaper DataFrame with a key distribution similar
    to that of ``rows``, used to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(keys)
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    is_hot_key = (
        None
        if fits_broadcast(table)
        else hot_key_predicate(rows if census is None else census, keys)
    )
    if is_hot_key is None:
        return rows.join(table, keys, how)
    hot_joined_df = rows.filter(is_hot_key).join(
        F.broadcast(table.filter(is_hot_key)), keys, how
    )
    return rows.filter(~is_hot_key).join(table, keys, how).unionByName(hot_joined_df)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``table`` is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= broadcast_threshold(table.sparkSession)
