"""Replication catalog queries, and analysis of which rows a lookback window would copy.

A catalog row names a table and lists its destination column names by position. Only rows in the
network-wide scope define a column mapping, but a row in any scope lists the table for replication.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.codes import NETWORK_SCOPE
from wardbook.functions.periods import (
    DAY,
    MICROSECOND,
    MINUTE,
    TimeLike,
    epoch_micros,
    in_lookback_window,
    elapsed_whole_units,
)
from wardbook.functions.sql import named
from wardbook.functions.text import (
    validate_identifier,
    is_identifier,
    is_qualified_name,
)
from wardbook.operators.merge import union_all
from wardbook.plans.cohorts import filter_not_null
from wardbook.schemas import INT, TEXT, TIME, columns
from wardbook.sources.local import from_rows

LOOKBACK = timedelta(minutes=10)
SCHEDULES = {"daily": DAY, "ten_minutes": timedelta(minutes=10)}
USABLE = "ok"


def listed_tables(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct ``table_name`` values listed in the catalog."""
    return filter_not_null(catalog_df, "table_name").select("table_name").distinct()


def filter_listed_tables(
    catalog_df: DataFrame, table_names: Collection[str]
) -> list[str]:
    """Return the ``table_names`` that are listed in the catalog."""
    listed_df = listed_tables(catalog_df).filter(
        F.col("table_name").isin(list(table_names))
    )
    return sorted(name for (name,) in listed_df.collect())


def listed_columns(catalog_df: DataFrame, scope: int = NETWORK_SCOPE) -> DataFrame:
    """Return the catalog's destination column name for each table and 1-based ``column_no``."""
    definitions_df = filter_not_null(catalog_df, "table_name").filter(
        f"scope_id = {scope:d}"
    )
    return (
        definitions_df.selectExpr(
            "table_name", "posexplode(column_names) AS (place, column_name)"
        )
        .selectExpr("table_name", "place + 1 AS column_no", "column_name")
        .distinct()
    )


def has_safe_name(qualified: bool = False) -> Column:
    """Check that ``table_name`` is a plain identifier, or has the form ``schema.table`` if ``qualified`` is set."""
    return (is_qualified_name if qualified else is_identifier)(F.col("table_name"))


def validate(
    catalog_df: DataFrame,
    column_counts: Mapping[str, int],
    scope: int = NETWORK_SCOPE,
    qualified: bool = False,
) -> DataFrame:
    """Validate each listed table, returning its ``verdict`` and, if valid, its ``column_names``.

    ``column_counts`` maps each table that may be replicated to its number of columns.
    """
    definition_expr = f"if(scope_id = {scope:d}, column_names, NULL)"
    entries_df = (
        filter_not_null(catalog_df, "table_name")
        .groupBy("table_name")
        .agg(
            *named(
                catalog_rows="count(*)",
                names=f"min({definition_expr})",
                other_names=f"max({definition_expr})",
            )
        )
    )
    known_tables_df = from_rows(
        catalog_df.sparkSession,
        column_counts.items(),
        columns(table_name=TEXT, width=INT),
    )
    has_unique_names = F.expr(
        "size(array_distinct(transform(names, name -> lower(name)))) = size(names)"
    )
    validation_status = (
        F.when(~has_safe_name(qualified), "bad_name")
        .when(F.expr("names IS NULL"), "no_definition")
        .when(F.expr("names <> other_names"), "conflicting")
        .when(
            ~(
                F.expr("size(names) > 0")
                & F.forall("names", is_identifier)
                & has_unique_names
            ),
            "bad_columns",
        )
        .when(F.expr("width IS NULL"), "unknown_table")
        .when(F.expr("width <> size(names)"), "wrong_length")
        .otherwise(USABLE)
    )
    return (
        entries_df.join(known_tables_df, "table_name", "left")
        .withColumn("verdict", validation_status)
        .selectExpr(
            "table_name",
            "catalog_rows",
            "verdict",
            f"if(verdict = '{USABLE}', names, NULL) AS column_names",
        )
    )


def recent_rows(
    df: DataFrame, as_of: TimeLike, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the rows entered in the ``lookback`` window ending at ``as_of``, inclusive at both ends."""
    return df.filter(in_lookback_window("entered_at", as_of, lookback))


def change_counts(
    catalog_df: DataFrame,
    tables: Mapping[str, DataFrame],
    as_of: TimeLike,
    lookbacks: Sequence[timedelta],
) -> DataFrame:
    """Count recent rows per listed table and lookback window, using one pruned scan per table."""
    table_names = filter_listed_tables(catalog_df, tables)
    recent_dfs = [
        recent_rows(tables[name], as_of, max(lookbacks)).select(
            F.lit(name).alias("table_name"), "entered_at"
        )
        for name in table_names
    ]
    # A placeholder row with a null timestamp is never counted, but keeps an unchanged table in the result.
    schema = columns(table_name=TEXT, entered_at=TIME)
    placeholders_df = from_rows(
        catalog_df.sparkSession, [(name, None) for name in table_names], schema
    )
    count_exprs = [
        F.struct(
            F.lit(lookback // MINUTE).alias("lookback_minutes"),
            F.count_if(in_lookback_window("entered_at", as_of, lookback)).alias(
                "row_count"
            ),
        )
        for lookback in lookbacks
    ]
    return (
        union_all([placeholders_df, *recent_dfs])
        .groupBy("table_name")
        .agg(F.array(*count_exprs).alias("counts"))
        .selectExpr("table_name", "inline(counts)")
        .selectExpr("*", "row_count > 0 AS has_changes")
    )


def polling_gaps(
    df: DataFrame,
    schedules: Mapping[str, timedelta] = SCHEDULES,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Count the rows that polling would miss, copy once or copy more than once, per schedule and entry day.

    A poll copies a row if it runs after the row is entered and received, and within ``lookback`` of
    its entry time. The number of such polls is computed arithmetically per row, without enumerating them.
    """

    def last_poll_index(micros_expr: str, interval: timedelta) -> str:
        """Return a SQL expression for the index of the last poll at or before the given time."""
        return f"({micros_expr} - pmod({micros_expr}, {interval // MICROSECOND})) DIV {interval // MICROSECOND}"

    poll_counts_sql = ", ".join(
        f"'{validate_identifier(name)}', {last_poll_index('last_chance', interval)} - {last_poll_index('seen - 1', interval)}"
        for name, interval in schedules.items()
    )
    visibility_bounds = {
        "seen": epoch_micros("greatest(entered_at, received_at)"),
        "last_chance": epoch_micros("entered_at") + lookback // MICROSECOND,
    }
    return (
        filter_not_null(df, "entered_at")
        .withColumns(visibility_bounds)
        .selectExpr(
            f"stack({len(schedules)}, {poll_counts_sql}) AS (schedule, polls)",
            "to_date(entered_at) AS entry_day",
        )
        .groupBy("schedule", "entry_day")
        .agg(
            *named(
                source_rows="count(*)",
                missed_rows="count_if(polls < 1)",
                copied_once="count_if(polls = 1)",
                copied_twice="count_if(polls > 1)",
            )
        )
    )


def lookback_coverage(df: DataFrame, lookbacks: Sequence[timedelta]) -> DataFrame:
    """Count the rows that arrive too late for any poll to copy them, per facility and lookback window."""
    late_counts_sql = ", ".join(
        f"{lookback // MINUTE}, count_if(delay > {lookback // MICROSECOND})"
        for lookback in lookbacks
    )
    return (
        filter_not_null(df, "entered_at")
        .withColumn(
            "delay",
            elapsed_whole_units(F.col("entered_at"), F.col("received_at"), MICROSECOND),
        )
        .groupBy("facility_id")
        .agg(
            F.expr(
                f"stack({len(lookbacks)}, {late_counts_sql}) AS (lookback_minutes, late_rows)"
            ),
            *named(all_rows="count(*)"),
        )
        .selectExpr("*", "late_rows / all_rows AS late_share")
    )
