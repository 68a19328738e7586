"""Compaction of the small batches written by frequent loads into large files, grouped by month."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.sources.tables import AppendTable

TARGET_FILE_BYTES = 256 << 20

_MONTH_PREFIX = "month+"
_UNDATED = "undated"


def list_uncompacted_batches(table: AppendTable) -> list[str]:
    """List the batches appended since the last compaction."""
    return [batch for batch in table.batches() if not batch.startswith(_MONTH_PREFIX)]


def compact(
    table: AppendTable,
    time_column: str = "entered_at",
    file_bytes: int = TARGET_FILE_BYTES,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Compact new batches into one per month, in files of about ``file_bytes``, and return the months written.

    Months without new rows are left untouched, and batches appended concurrently stay uncompacted.
    All rows are preserved, including duplicates, unless ``combine`` merges them. A compacted batch is
    still rejected if it is redelivered.
    """
    uncompacted = list_uncompacted_batches(table)
    if not uncompacted:
        return []
    month_sql = f"coalesce(string(trunc(`{time_column}`, 'MM')), '{_UNDATED}')"
    months = {
        month
        for (month,) in table.read(uncompacted)
        .selectExpr(month_sql)
        .distinct()
        .collect()
    }
    input_batches = uncompacted + [
        batch
        for batch in table.batches(_MONTH_PREFIX)
        if batch[len(_MONTH_PREFIX) :].rpartition("+")[0] in months
    ]
    df = table.read(input_batches)

    file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    row_count, total_bytes = file_stats.agg(
        *named(count="coalesce(sum(count), 0)", size="coalesce(sum(file_size), 1)")
    ).first()
    batch = F.concat(
        F.lit(_MONTH_PREFIX), F.expr(month_sql), F.lit(f"+{uuid.uuid4().hex[:12]}")
    )
    batched_df = (combine(df) if combine else df).withColumn("_batch", batch)
    # Range partitioning clusters each month's rows by time, while splitting large months and skewed timestamps.
    repartitioned_df = batched_df.repartitionByRange(
        total_bytes // file_bytes + 1, "_batch", time_column, F.spark_partition_id()
    )
    table.exchange(
        input_batches,
        repartitioned_df,
        "_batch",
        rows_per_file=2 * row_count * file_bytes // total_bytes + 1,
    )
    return sorted(months)
