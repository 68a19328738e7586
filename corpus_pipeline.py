"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage processes the
full output of the previous stage and is materialized as Parquet before the next stage reads it.

The four filter stages pass their input columns through unchanged. They keep null and empty texts,
although exact deduplication treats these as duplicates of each other. Every stage drops rows with a
null ``doc_id`` and deduplicates by ``doc_id``, keeping the row whose text sorts last.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import decontamination, exact_dedup, jaccard_join, packing, toxicity
from wardbook.llm.corpus import (
    deduplicate_by_doc_id,
    prefiltered_anti_join,
    store,
    materialize_result,
)
from wardbook.llm.queries import SEQUENCE_TOKENS, TOXIC_FROM, read, tokenizer_file
from wardbook.session import build_session
from wardbook.sources.scratch import cleanup_scratch


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return prefiltered_anti_join(
        deduplicate_by_doc_id(docs),
        store(rejected.select("doc_id"), "rejected"),
        "doc_id",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = toxicity.train(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic_rows(deduplicate_by_doc_id(docs), model, TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest ``doc_id``."""
    return _exclude_rejected(
        docs, exact_dedup.find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    components = jaccard_join.find_near_duplicates(docs, width=5, threshold=0.8)
    return _exclude_rejected(docs, components.filter("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item in ``sf_dir``."""
    return _exclude_rejected(
        docs, decontamination.benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token id chunks and their positions; ``packing.build_sequences`` joins and pads them."""
    return packing.pack(
        packing.tokenise_and_split(docs, tokenizer_file(), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs


def main(data_dir: str, output: str) -> None:
    spark = build_session("corpus-pipeline")
    packing.build_sequences(run(spark, data_dir), SEQUENCE_TOKENS).write.parquet(output)
    cleanup_scratch(spark)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    main(*sys.argv[1:])
