"""Exact sets of 64-bit IDs as bitmaps that can be stored in parts. Set merges are order-independent and idempotent.

A set has one row per non-empty ``word``. The upper 58 bits of an ID select the word, and the lower 6 select a
position in its ``bits``. Nearby IDs therefore share a row, sparse IDs cost at most one row each, and a large set
is partitioned across tasks by word. Union, intersection and cardinality are ``|``, ``&`` and ``bit_count``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sql import named


def to_bitmaps(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Aggregate ``id_col`` into one bitmap per group, returning the grouping ``keys`` and ``word, bits, nulls``.

    Null IDs are excluded from the set and counted in ``nulls``, in a row with a null word and no bits set.
    """
    bits_expr = f"coalesce(bit_or(1L << int({id_col} & 63)), 0)"
    grouped = df.groupBy(*keys, *named(word=f"bigint({id_col}) >> 6"))
    return grouped.agg(*named(bits=bits_expr, nulls=f"count_if({id_col} IS NULL)"))


def merge_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], predicates: Mapping[str, str]
) -> DataFrame:
    """Union bitmaps per group, with one column per entry in ``predicates`` holding the bits of its matching rows."""
    unions = {
        name: f"bit_or(if({predicate}, bits, 0))"
        for name, predicate in predicates.items()
    }
    return bitmaps.groupBy(*keys, "word").agg(*named(**unions, nulls="sum(nulls)"))


def rollup_counts(
    bitmaps: DataFrame, levels: Mapping[str, Sequence[str]], counts: Mapping[str, str]
) -> DataFrame:
    """Roll up ``merge_bitmaps`` output to several grouping ``levels`` in one pass and count distinct IDs per group.

    Each entry in ``counts`` is a bitwise expression over the bitmap columns, such as ``a & ~b``. The result has the
    ``level`` name, all grouping columns (null where not part of the level), the counts and ``nulls``.
    """
    keys = list(dict.fromkeys(column for level in levels.values() for column in level))
    unions = {
        name: f"bit_or({name})"
        for name in bitmaps.columns
        if name not in (*keys, "word", "nulls")
    }
    cases = [
        " AND ".join(f"grouping({key}) = {int(key not in level)}" for key in keys)
        for level in levels.values()
    ]
    level_expr = f"CASE {' '.join(f'WHEN {case or True} THEN {name!r}' for case, name in zip(cases, levels))} END"
    return (
        bitmaps.groupingSets(
            [[*level, "word"] for level in levels.values()], *keys, "word"
        )
        .agg(*named(level=level_expr, **unions, nulls="sum(nulls)"))
        .groupBy("level", *keys)
        .agg(
            *named(
                **{name: f"sum(bit_count({expr}))" for name, expr in counts.items()},
                nulls="sum(nulls)",
            )
        )
    )


def with_period_history(
    bitmaps: DataFrame, keys: Sequence[str], period_expr: str, next_period_expr: str
) -> DataFrame:
    """Return the ``present``, ``previous`` and cumulative ``earlier`` bitmaps per group, ``word`` and ``period``.

    The expressions give a row's period and the next period, which gets a row even if its own set is empty. The
    running union is partitioned by word, so each window holds one row per period regardless of group size.
    """
    stack_expr = f"stack(2, {period_expr}, bits, 0L, {next_period_expr}, 0L, bits) AS (period, present, previous)"
    sets = (
        bitmaps.filter("word IS NOT NULL")
        .selectExpr(*keys, "word", stack_expr)
        .groupBy(*keys, "word", "period")
    )
    sets = sets.agg(*named(present="bit_or(present)", previous="bit_or(previous)"))
    return sets.withColumn(
        "earlier",
        F.bit_or("previous").over(Window.partitionBy(*keys, "word").orderBy("period")),
    )
