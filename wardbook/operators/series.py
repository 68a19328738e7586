"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.functions.periods import Period


def fill_days(
    daily_df: DataFrame, key: str, period: Period, measures: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` and ``day`` of the period, filling the measures of missing days with zero.

    ``daily_df`` must have at most one row per key and day, all within the period. Each row is exploded up to
    the key's next row, which avoids a calendar join. The period's length bounds the row count per key.
    """
    window_clause = f"OVER (PARTITION BY {key} ORDER BY day)"
    date_ranges_df = daily_df.selectExpr(
        "*",
        f"if(lag(day) {window_clause} IS NULL, DATE '{period.first}', day) AS _from",
        f"coalesce(lead(day) {window_clause} - 1, DATE '{period.last}') AS _to",
    )
    return date_ranges_df.selectExpr(
        "*", "explode(sequence(_from, _to)) AS _day"
    ).selectExpr(
        key,
        "_day AS day",
        *(f"if(_day = day, {name}, 0) AS {name}" for name in measures),
    )
