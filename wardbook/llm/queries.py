"""Queries that run each operator with its production parameters on a full table from a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm import (
    clustering,
    decontamination,
    exact_dedup,
    html_extraction,
    infilling,
    jaccard_join,
    language,
    line_dedup,
    packing,
    page_examples,
    personal_data,
    personal_data_examples,
    substring_dedup,
    toxicity,
)
from wardbook.sources.source import ParquetSource

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXIC_FROM = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetSource(spark, data_dir).stored(table)


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Path(tokenizer_dir, TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length."""
    model = html_extraction.train(page_examples.build_training_table(spark))
    pages = html_extraction.extract(read(spark, data_dir, "pages"), model)
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.train(documents.filter(~held_out))
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic sentences, holding out a fifth of the labels from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.train(documents, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offences",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard similarity >= 0.85 on four-word shingles)."""
    return jaccard_join.find_near_duplicates(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents; return word counts and a hash of the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read(spark, data_dir, "documents"), min_words=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the closest match."""
    return decontamination.detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = packing.tokenise_and_split(
        read(spark, data_dir, "documents"),
        tokenizer_file(tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a hash of the pattern matches, plus a list of all spans."""
    tagger = personal_data.train(personal_data_examples.starter_table(spark))
    tagged = personal_data.find(
        read(spark, data_dir, "documents").select("doc_id", "text"), tagger
    )
    count_expr = "bigint(size(filter(base, span -> span.kind = '{}')))".format
    return tagged.selectExpr(
        "doc_id", "spans", "filter(spans, span -> NOT span.learned) AS base"
    ).select(
        "doc_id",
        *named(**{f"n_{kind}": count_expr(kind) for kind in personal_data.PATTERNS}),
        F.sha2(personal_data.format_spans(F.col("base")), 256).alias("base_sha256"),
        personal_data.format_spans(F.col("spans")).alias("spans"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters after five k-means iterations, with per-cluster and total inertia."""
    return clustering.cluster(
        read(spark, data_dir, "embeddings"),
        dimensions=64,
        clusters=40,
        rounds=5,
        seed=2,
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with hashes of the output and restored text."""
    transformed = infilling.fill_in_middle(
        read(spark, data_dir, "documents").select("doc_id", "text"), seed=7
    )
    return transformed.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
