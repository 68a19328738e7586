"""Shared operator utilities for input normalization, intermediate tables and training data sampling."""

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.key_filter import KeyFilter
from wardbook.sources.folders import OwnedFolder
from wardbook.sources.scratch import create_scratch_folder

MAX_CLASSES = 1_000

# Maximum size of each broadcast shard of a key filter. Larger key sets use more shards.
_SHARD_BYTES = 8 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups allow fine-grained splits downstream. Dictionary encoding does not help with hashes or text.
_LAYOUT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}

_intermediate_tables: ContextVar[list[OwnedFolder]] = ContextVar("interim tables")
_settings_lock = threading.Lock()
# Each session's original config value, with one entry per in-flight write.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each id.

    Checks for duplicate ids first, so the text is shuffled only when there are any.
    """
    valid_df = documents.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    wrapped_df = valid_df.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        wrapped_df.groupBy("doc_id")
        .agg(F.expr("max_by(row, struct(text, to_json(row))) AS row"))
        .select("row.*")
    )


def normalize_documents(df: DataFrame) -> DataFrame:
    """Return one ``doc_id, text`` row per document.

    Null text becomes an empty string, and rows with a null id are dropped. For duplicate ids, the
    lexicographically greatest text is kept. All other columns are ignored, regardless of their names.
    """
    return deduplicate_by_doc_id(
        df.selectExpr("bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text")
    )


def store(rows: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write ``rows`` as Parquet to the shared checkpoint folder and read them back.

    This truncates the lineage, so upstream shuffle files are released immediately. Set ``large_rows`` for
    megabyte-sized rows, so that readers load only a few at a time.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    _intermediate_tables.get([]).append(folder)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_LAYOUT, maxRecordsPerFile=8 if large_rows else 0).parquet(
            folder.path
        )
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so the last concurrent write to finish restores it."""
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _settings_lock:
            original = saved_values.pop()
            if not saved_values:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original)


def materialize_result(
    build_result: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the output of ``build_result``, then delete the intermediate tables it stored.

    An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    intermediate_folders: list[OwnedFolder] = []
    token = _intermediate_tables.set(intermediate_folders)
    try:
        df = build_result()
    finally:
        _intermediate_tables.reset(token)
    result_df = store(df, purpose)
    for folder in intermediate_folders:
        folder.discard()
    return result_df


def approx_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` without a shuffle, with a false positive rate of about 0.1%."""
    return KeyFilter(keys_df, [key], _SHARD_BYTES).passing(df)


def prefiltered_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` (one row per key) with ``keys_df``, dropping most unmatched rows before the shuffle."""
    return approx_semi_join(df, keys_df, key).join(
        keys_df.select(key).distinct(), key, "left_semi"
    )


def prefiltered_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` (one row per key) with ``keys_df``. Most unmatched rows bypass the shuffle."""
    wrapped_df = df.select(
        F.col(key).cast(keys_df.schema[key].dataType), F.struct("*").alias("row")
    )
    candidates_df, unmatched_df = KeyFilter(keys_df, [key], _SHARD_BYTES).divided(
        wrapped_df
    )
    return unmatched_df.union(
        candidates_df.join(keys_df.select(key), key, "left_anti")
    ).select("row.*")


def prefiltered_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized ``lookup_df``, shuffling only candidate matches. Keys must be unique on both sides."""
    candidates_df, unmatched_df = KeyFilter(lookup_df, [key], _SHARD_BYTES).divided(df)
    return candidates_df.join(lookup_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def sanitize_text(column: str) -> Column:
    """Cast a column to string, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def passthrough_columns(
    df: DataFrame, new_columns: Collection[str], struct: str | None = None
) -> list[str]:
    """Return backtick-quoted references to the columns of ``df`` that are not in ``new_columns``.

    If ``struct`` is given, they refer to the fields of that struct column, which wraps the original rows.
    """
    names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in new_columns
    ]
    return [f"{struct}.`{name}`" if struct else f"`{name}`" for name in names]


def with_udf_fields(df: DataFrame, udf, column: str) -> DataFrame:
    """Apply a UDF to a text column and add its struct fields as columns, replacing any with the same names."""
    struct_col = udf(F.coalesce(F.col(column).cast("string"), F.lit("")))
    return df.select(
        *passthrough_columns(df, udf.returnType.names), F.inline(F.array(struct_col))
    )


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a deterministic, stratified ``text, label`` sample of at most ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has the columns ``doc_id, label``. Both limits are split evenly across classes, and texts are never
    truncated. Null labels and empty texts carry no signal and are dropped. The greatest label per document is used.
    """
    texts = normalize_documents(documents)
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = texts.selectExpr(
        "doc_id",
        "octet_length(text) AS bytes",
        f"(xxhash64(doc_id) >>> 11) / {2**53} AS draw",
    )
    sizes = store(sizes.filter("bytes > 0").join(doc_labels, "doc_id"), "labelled")
    classes = sizes.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not classes:
        return (
            texts.join(doc_labels, "doc_id").select("text", "label").limit(0).toArrow()
        )

    row_quota = max_rows // len(classes)
    byte_quota = max_bytes // len(classes)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in classes
            for value in (label, 1.5 * row_quota / count)
        )
    )
    candidates = (
        sizes.filter(F.col("draw") < fractions[F.col("label")])
        .orderBy("draw", "doc_id")
        .take(2 * max_rows)
    )
    row_counts = Counter()
    byte_counts = Counter()
    sample = []
    for row in candidates:
        if (
            row_counts[row.label] < row_quota
            and byte_counts[row.label] + row.bytes <= byte_quota
        ):
            row_counts[row.label] += 1
            byte_counts[row.label] += row.bytes
            sample.append(row)
    sample_ids = pa.table(
        {"doc_id": pa.array([row.doc_id for row in sample], pa.int64())}
    )
    sample_texts = texts.join(
        F.broadcast(documents.sparkSession.createDataFrame(sample_ids)), "doc_id"
    ).toArrow()
    sample.sort(key=lambda row: row.doc_id)
    return pa.table(
        {
            "text": sample_texts.sort_by("doc_id")["text"],
            "label": [row.label for row in sample],
        }
    )
