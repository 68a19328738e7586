"""Data quality checks on the source tables, including rows that reports omit or double-count."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardbook.codes import DELETED, LIVE
from wardbook.functions.periods import (
    DAY,
    TimeLike,
    elapsed,
    epoch_micros,
    is_last_day_of_month,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.key_filter import prefilter_by_keys
from wardbook.operators.merge import union_all
from wardbook.operators.skew import lookup_join, apply_per_key
from wardbook.plans.cohorts import (
    IS_LIVE,
    IS_REPORTABLE_VISIT,
    STAY_KEYS,
    counted_visits,
    filter_not_null,
)
from wardbook.schemas import INT, TEXT, TIME, columns
from wardbook.sources.local import from_rows

# Maps (table name, column name) to the expression for that column's values.
_ColumnExpressions = Mapping[tuple[str, str], Column]


def validate_admissions(
    admissions: DataFrame, facilities: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Add a ``problems`` array listing the checks each inpatient record fails, empty for valid records."""
    known_facilities = (
        facilities.select("facility_id").distinct().withColumn("is_known", F.lit(True))
    )
    checks = {
        "missing_key": F.expr(" OR ".join(f"{name} IS NULL" for name in STAY_KEYS)),
        "unknown_facility": F.expr("facility_id IS NOT NULL AND is_known IS NULL"),
        "missing_time": F.expr("entered_at IS NULL OR admitted_at IS NULL"),
        "future_time": F.expr("greatest(entered_at, admitted_at, discharged_at)")
        > timestamp_ntz_literal(as_of),
        "negative_stay": F.expr("discharged_at < admitted_at"),
        "bad_flag": F.expr(f"is_valid IS NULL OR is_valid NOT IN ({DELETED}, {LIVE})"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return lookup_join(admissions, known_facilities, ["facility_id"]).select(
        *admissions.columns, problems.alias("problems")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), *named(row_count="count(*)"))
        for name, df in tables.items()
    )


def count_populated_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total and non-null row counts for each column of each table, numbering columns from 1."""

    def count_non_null(name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{position}, '{column}', count(`{column}`)"
            for position, column in enumerate(df.columns, 1)
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_no, column_name, filled_rows)"
        return df.agg(
            F.lit(name).alias("table_name"),
            *named(row_count="count(*)"),
            F.expr(stack_expr),
        )

    return union_all(count_non_null(name, df) for name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts and the top value's frequency for each column.

    Each column is read once. Integers and timestamps are converted to 64-bit integers, all other types to strings.
    """
    integer_exprs, string_exprs = {}, {}
    for table, df in tables.items():
        for field in df.schema:
            if field.dataType == TIME:
                integer_exprs[table, field.name] = epoch_micros(f"`{field.name}`")
            elif isinstance(field.dataType, IntegralType):
                integer_exprs[table, field.name] = F.expr(f"bigint(`{field.name}`)")
            else:
                string_exprs[table, field.name] = F.expr(f"string(`{field.name}`)")

    def build_profile(column_exprs: _ColumnExpressions, is_empty: str) -> DataFrame:
        return _aggregate_by_column(
            _count_values(tables, column_exprs),
            column_exprs,
            row_count="sum(n)",
            null_rows="sum(n) FILTER (WHERE value IS NULL)",
            empty_rows=f"sum(n) FILTER (WHERE {is_empty})",
            distinct_values="count(value)",
            top_value_rows="max(n) FILTER (WHERE value IS NOT NULL)",
        )

    type_groups = [(integer_exprs, "false"), (string_exprs, "value = ''")]
    return union_all(
        build_profile(column_exprs, is_empty)
        for column_exprs, is_empty in type_groups
        if column_exprs
    )


def unknown_ids(
    tables: Mapping[str, DataFrame], master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check referential integrity by counting rows with null, known and unknown IDs per table and ID column.

    ``master_tables`` maps each ID column name to its master table. IDs are pre-aggregated before the join.
    """

    def check_foreign_key(column: str, master: DataFrame) -> DataFrame:
        column_exprs = {(table, column): F.col(column) for table in tables}
        known_ids = (
            master.selectExpr(f"{column} AS value")
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        return _aggregate_by_column(
            _count_values(tables, column_exprs).join(known_ids, "value", "left"),
            column_exprs,
            null_rows="sum(n) FILTER (WHERE value IS NULL)",
            known_rows="sum(n) FILTER (WHERE is_known)",
            unknown_rows="sum(n) FILTER (WHERE value IS NOT NULL AND is_known IS NULL)",
            unknown_ids="count(value) FILTER (WHERE is_known IS NULL)",
        )

    return union_all(
        check_foreign_key(column, master) for column, master in master_tables.items()
    )


def _count_values(
    tables: Mapping[str, DataFrame], column_exprs: _ColumnExpressions
) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` per column. ``place`` is the column's index in ``column_exprs``."""
    stack_args_by_table = defaultdict(list)
    for position, ((table, _), expr) in enumerate(column_exprs.items()):
        stack_args_by_table[table] += [F.lit(position), expr]
    stacked = union_all(
        tables[table].select(
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias("place", "value")
        )
        for table, stack_args in stack_args_by_table.items()
    )
    return stacked.groupBy("value", "place").agg(*named(n="count(*)"))


def _aggregate_by_column(
    counts: DataFrame, column_exprs: _ColumnExpressions, **aggregates: str
) -> DataFrame:
    """Aggregate value counts by table and column name, filling missing results with 0."""
    schema = columns(place=INT, table_name=TEXT, column_name=TEXT)
    column_lookup = from_rows(
        counts.sparkSession,
        [(position, *column) for position, column in enumerate(column_exprs)],
        schema,
    )
    return (
        column_lookup.join(
            counts.groupBy("place").agg(*named(**aggregates)), "place", "left"
        )
        .drop("place")
        .fillna(0)
    )


def live_archive_overlap(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Find visit numbers present in both the live and archive tables, with the excess rows each adds to totals."""
    candidate_keys = prefilter_by_keys(archive.select("visit_no"), visits, ["visit_no"])
    all_visits = visits.withColumn("is_live", F.lit(True)).unionByName(
        archive.withColumn("is_live", F.lit(False))
    )
    return apply_per_key(
        prefilter_by_keys(
            filter_not_null(all_visits, "visit_no"), candidate_keys, ["visit_no"]
        ),
        ["visit_no"],
        _summarize_overlap,
    )


def _summarize_overlap(both: DataFrame) -> DataFrame:
    all_equal = " AND ".join(
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in both.columns
        if name not in ("visit_no", "is_live")
    )
    return (
        both.groupBy("visit_no")
        .agg(
            *named(
                live_rows="count_if(is_live)",
                archive_rows="count_if(NOT is_live)",
                identical=all_equal,
                counted_rows=f"count_if({IS_REPORTABLE_VISIT} AND reg_flag IS NOT NULL)",
            )
        )
        .filter("live_rows > 0 AND archive_rows > 0")
        .selectExpr("*", "greatest(counted_rows - 1, 0) AS excess_rows")
    )


def count_last_day_omissions(
    visits: DataFrame, archive: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Count reported rows and rows omitted because the reports exclude the last day of each month."""
    services = {
        "outpatient": counted_visits(visits, archive),
        "inpatient": filter_not_null(
            admissions.filter(IS_LIVE), "facility_id", "entered_at"
        ),
    }
    entries = union_all(
        df.selectExpr(f"'{service}' AS service", "facility_id", "entered_at")
        for service, df in services.items()
    )
    return (
        entries.withColumn("is_omitted", is_last_day_of_month("entered_at"))
        .groupBy("service", "facility_id", *year_month("entered_at"))
        .agg(
            *named(
                reported_rows="count_if(NOT is_omitted)",
                omitted_rows="count_if(is_omitted)",
                omitted_share="count_if(is_omitted) / count(*)",
            )
        )
    )


def find_feed_gaps(
    tables: Mapping[str, DataFrame], since: TimeLike, as_of: TimeLike, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` in which a previously active facility entered no rows into a table.

    Gaps ending after ``since`` are returned in full, even if they began earlier. ``resumed_at`` is null for gaps
    still open at ``as_of``. A gap lasts at least a day, so only the first and last entry of each day are
    needed, plus the last entry up to ``since``.
    """
    in_range = F.col("entered_at") <= timestamp_ntz_literal(as_of)
    day = F.when(
        F.col("entered_at") > timestamp_ntz_literal(since), F.to_date("entered_at")
    )
    entries = union_all(
        filter_not_null(df, "facility_id")
        .filter(in_range)
        .select(F.lit(name).alias("table_name"), "facility_id", "entered_at")
        for name, df in tables.items()
    )
    return (
        entries.groupBy("table_name", "facility_id", day.alias("day"))
        .agg(*named(opening="min(entered_at)", silent_since="max(entered_at)"))
        .selectExpr(
            "*",
            "lead(opening) OVER (PARTITION BY table_name, facility_id ORDER BY opening) AS resumed_at",
        )
        .withColumn("until", F.coalesce("resumed_at", timestamp_ntz_literal(as_of)))
        .withColumn("silent_days", elapsed("silent_since", "until", DAY))
        .filter(f"silent_days >= {max(min_days, 1)}")
        .select(
            "table_name", "facility_id", "silent_since", "resumed_at", "silent_days"
        )
    )
