"""Default dates and table readers shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import DAY, TimeLike, Period, previous_month, run_clock
from wardbook.schemas import REPORT_TIME_COLUMNS
from wardbook.sources.source import ParquetSource

# For reproducibility, named queries default to a fixed as-of time and a fixed start date for their
# daily series. Jobs, in contrast, default to the current time.
AS_OF = datetime(2024, 1, 15)
FIRST_DAY = date(2023, 7, 1)

VISIT_TABLES = ("visits", "visits_archive")


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the given tables from ``data_dir`` using their declared schemas."""
    return list(ParquetSource(spark, data_dir).tables(table_names).values())


def read_for_report(
    spark: SparkSession, data_dir: str, as_of: TimeLike, *table_names: str
) -> list[DataFrame]:
    """Read tables like ``read``, pruning month-partitioned tables to the month before ``as_of``."""
    return list(
        ParquetSource(spark, data_dir)
        .focused_on(previous_month(as_of), REPORT_TIME_COLUMNS)
        .tables(table_names)
        .values()
    )


def get_elapsed_period(as_of: TimeLike, first_day: TimeLike) -> Period:
    """Return the period from ``first_day`` through the last full day before ``as_of``."""
    return Period(run_clock(first_day).date(), run_clock(as_of).date() - DAY)
