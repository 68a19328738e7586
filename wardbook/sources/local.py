"""Helpers for moving small, size-checked datasets between Python and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame, at_most: int) -> list[Row] | None:
    """Collect ``df`` to the driver, or return ``None`` if it has more than ``at_most`` rows."""
    rows = df.take(at_most + 1)
    return rows if len(rows) <= at_most else None
