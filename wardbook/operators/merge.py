"""Set-based UPDATE, upsert (DELETE + INSERT) and deduplication for file-backed tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the other columns. Nulls rank lowest.

    Uses an aggregation rather than a window, so each task emits one row per key. Supports streaming DataFrames.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS _latest")
    )
    if not keys:
        latest_df = latest_df.filter("_latest IS NOT NULL")
    return latest_df.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def update_where(
    target_df: DataFrame,
    updates_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    where: Column | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``columns`` in every row of ``target_df`` that matches an update and satisfies ``where``.

    If several updates match a row, the last by ``order_by`` wins, as if they had been applied sequentially.
    Without ``keys``, every update matches every row. No rows are inserted or deleted.
    """
    required_columns = list(dict.fromkeys([*keys, *order_by, *columns]))
    latest_updates_df = latest_per_key(
        updates_df.select(required_columns), keys, order_by
    )
    latest_updates_df = latest_updates_df.selectExpr(
        *keys, f"struct({', '.join(columns)}) AS _new"
    )
    joined_df = (
        target_df.join(latest_updates_df, list(keys), "left")
        if keys
        else target_df.withColumn("_new", latest_updates_df.scalar())
    )
    should_update = (
        F.expr("_new IS NOT NULL")
        if where is None
        else F.expr("_new IS NOT NULL") & where
    )
    assignments = {
        name: F.when(should_update, F.col(f"_new.{name}")).otherwise(F.col(name))
        for name in columns
    }
    return joined_df.withColumns(assignments).selectExpr(*target_df.columns)


def delete_by_keys(
    target_df: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target_df`` whose keys are not in ``deletes_df``, using null-safe equality."""
    delete_keys_df = deletes_df.selectExpr(*(f"{key} AS _gone_{key}" for key in keys))
    return target_df.join(
        delete_keys_df,
        F.expr(" AND ".join(f"{key} <=> _gone_{key}" for key in keys)),
        "left_anti",
    )


def replace_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing all target rows that have the same keys."""
    return delete_by_keys(target_df, source_df, keys).unionByName(source_df)
