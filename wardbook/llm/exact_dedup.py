"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries, and each distinct chunk gets an ID that is verified
against its bytes. A document's recipe is the ordered list of its chunk IDs, so two texts are equal
if and only if their recipes are. Chunks are shuffled once, after map-side deduplication; full
documents are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.corpus import normalize_documents, store
from wardbook.llm.expressions import let
from wardbook.operators.skew import lookup_join

_SENTENCE_PATTERN = r"[^.\n]*[.\n]?"


def content_defined_chunks(text: Column, mean_bytes: int, max_bytes: int) -> Column:
    """Split a text into an array of binary chunks at content-defined boundaries.

    A sentence or line ends a chunk if its hash modulo ``mean_bytes`` is less than its byte length, so an edit
    only affects the boundary of the edited sentence. Oversized chunks are split every ``max_bytes``.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            sentence = sentences[end - 1]
            return (end == F.size(sentences)) | (
                F.pmod(F.crc32(sentence), mean_bytes) < F.octet_length(sentence)
            )

        def build_chunks(ends: Column, index: Column) -> Column:
            positions = F.sequence(
                F.coalesce(F.get(ends, index - 1), F.lit(0)), ends[index] - 1
            )
            sentence_slice = F.transform(
                positions, lambda position: sentences[position]
            )
            return let(F.concat_ws("", sentence_slice).cast("binary"), split_oversized)

        boundaries = F.filter(F.sequence(F.lit(1), F.size(sentences)), is_boundary)
        return let(
            boundaries,
            lambda ends: F.flatten(
                F.transform(ends, lambda _, index: build_chunks(ends, index))
            ),
        )

    def split_oversized(chunk: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(chunk), F.lit(1)), F.lit(max_bytes)
        )
        return F.transform(starts, lambda start: F.substring(chunk, start, max_bytes))

    return let(F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), chunk_sentences)


def recipes(
    documents: DataFrame,
    mean_bytes: int = 2048,
    max_bytes: int = 16_384,
    digest_bits: int = 64,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_sha256`` and chunk recipe (``digests`` and ``variants``).

    A chunk is identified by its digest and its rank among the distinct chunks that share that digest.
    ``variants`` lists ``position, rank`` only for digests with a hash collision.
    """
    normalized_df = normalize_documents(documents)
    chunks = content_defined_chunks(F.col("text"), mean_bytes, max_bytes)

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    chunks_df = normalized_df.select(
        "doc_id", F.posexplode(chunks).alias("position", "chunk")
    )
    chunks_df = chunks_df.withColumn("digest", hash_chunk(F.col("chunk")))
    digest_counts_df = (
        chunks_df.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions_df = store(
        digest_counts_df.filter("count > 1").select("digest"), "ambiguous-digests"
    )
    recipes_df = normalized_df.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, hash_chunk).alias("digests"),
    )
    empty_variants = F.array().cast("array<struct<position: int, rank: int>>")
    if collisions_df.isEmpty():
        return recipes_df.withColumn("variants", empty_variants)

    colliding_chunks_df = store(
        lookup_join(chunks_df, collisions_df, ["digest"], "left_semi"),
        "ambiguous-chunks",
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    ranks_df = (
        colliding_chunks_df.select("digest", "chunk")
        .distinct()
        .withColumn("rank", rank)
    )
    variants_df = (
        lookup_join(colliding_chunks_df, ranks_df, ["digest", "chunk"], "inner")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "rank"))).alias("variants")
        )
    )
    return recipes_df.join(variants_df, "doc_id", "left").withColumn(
        "variants", F.coalesce("variants", empty_variants)
    )


def find_exact_duplicates(documents: DataFrame, **chunking_options: int) -> DataFrame:
    """Group exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    Texts are compared verbatim, and the document with the largest ID in each group is kept. Null and
    empty texts are treated as equal. Rows without an ID are dropped, and rows with the same ID count once.
    ``chunking_options`` are passed to ``recipes`` and do not affect the result.
    """
    recipe_cols = ["digests", "variants"]
    recipes_df = store(recipes(documents, **chunking_options), "recipes")
    groups_df = recipes_df.groupBy(*recipe_cols).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        recipes_df, store(groups_df.filter("group_size > 1"), "copies"), recipe_cols
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
    )
