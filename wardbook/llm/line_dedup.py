"""Remove duplicate and near-duplicate lines across a corpus, using only DataFrame functions.

Every distinct line gets a MinHash signature of its character shingles. Lines that match in any LSH band
become candidate pairs, which are verified by exact Jaccard similarity and merged by a distributed
union-find. The first line of each connected component is kept.
"""

import math
import random
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm.corpus import (
    normalize_documents,
    prefiltered_semi_join,
    store,
    materialize_result,
)
from wardbook.llm.expressions import character_shingles, is_blank, let, shingle_hashes
from wardbook.llm.linking import Jaccard, exact_ratio, similar_components

# For long lines, about this many hashes per bin pass the prefilter and are considered for the bin's minimum.
_CONTENDERS = 4
# In buckets larger than this, lines are paired only on their rarest shingles.
_SMALL_BUCKET = 32
# Densifying an empty bin rarely needs more than this many fallback bins.
_FIRST_LENDERS = 3


@dataclass(frozen=True)
class _LineJaccard(Jaccard):
    """Compares hashes instead of strings where that is exact, since Spark's set functions are twice as fast on them.

    XXH64 is a bijection on eight-byte inputs, so eight-character Latin-1 shingles are equal if and only if
    their hashes are. All other pairs are verified on the strings.
    """

    width: int

    def tokens(self, text: Column) -> Column:
        return shingle_hashes(
            F.encode(F.make_valid_utf8(text), "UTF-32"), self.width, bytes_each=4
        )

    def similar(self, pairs: DataFrame) -> DataFrame:
        if self.width != 8:
            return super().similar(pairs)
        texts = [F.col("a_text"), F.col("b_text")]
        can_use_hashes = reduce(
            and_, (text.rlike(r"\A[\x00-\xFF]{8,}+\z") for text in texts)
        )
        hash_cols = [
            F.when(
                can_use_hashes,
                shingle_hashes(F.encode(text, "ISO-8859-1"), 8, bytes_each=1),
            )
            for text in texts
        ]
        # Each generator evaluates its values once and keeps the downstream set functions eligible for codegen.
        hashed_pairs = pairs.select(
            "*", F.inline(F.array(F.struct(*hash_cols))).alias("left", "right")
        )
        with_overlap = hashed_pairs.withColumn(
            "shared",
            F.expr("explode(array(bigint(size(array_intersect(left, right)))))"),
        )
        size_exprs = (
            "bigint(size(left)) + size(right)",
            "bigint(size(array_distinct(left))) + size(array_distinct(right))",
        )
        meets_threshold = reduce(
            or_,
            (
                self.enough(F.col("shared"), F.expr(size_expr))
                for size_expr in size_exprs
            ),
        )
        return with_overlap.filter(
            F.when(F.col("left").isNull(), self.verify(*texts)).otherwise(
                meets_threshold
            )
        )


def required_bands(threshold: float, band_rows: int, recall: float) -> int:
    """Return the number of LSH bands needed to find a pair exactly at the threshold with probability ``recall``.

    Accounts for bins whose minimum passes the hash prefilter in the shorter line but not in the longer one.
    """
    if not 0 < recall < 1:
        raise ValueError("the recall must lie between 0 and 1")
    collision_prob = threshold * (
        1 - math.exp(-_CONTENDERS) + math.exp(-_CONTENDERS / threshold)
    )
    return (
        1
        if threshold == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(collision_prob**band_rows)))
    )


def minhash_bands(
    lines: DataFrame, width: int, num_bands: int, band_rows: int
) -> DataFrame:
    """Map ``id, text`` rows to ``id`` and ``buckets``, which holds one hash per signature band.

    This is one-permutation MinHash: each shingle is hashed once, into one of the signature's bins, and each
    bin keeps its minimum hash. An empty bin is filled from the others in a fixed, per-bin random order
    (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).

    Long lines are prefiltered to their small hashes. If that leaves many bins empty, the line is
    repetitive and its signature is recomputed without the prefilter.
    """
    fast_signatures = store(
        _compute_signatures(
            lines, width, num_bands, band_rows, _CONTENDERS * num_bands * band_rows
        ),
        "signatures",
    )
    repetitive_lines = prefiltered_semi_join(
        lines, fast_signatures.filter("sparse"), "id"
    )
    full_signatures = store(
        _compute_signatures(
            repetitive_lines, width, num_bands, band_rows, contenders=2**31 - 1
        ),
        "signatures",
    )
    buckets = F.array(*(f"band{band}" for band in range(num_bands)))
    return (
        fast_signatures.filter("NOT sparse")
        .union(full_signatures)
        .select("id", buckets.alias("buckets"))
    )


def _compute_signatures(
    lines: DataFrame, width: int, num_bands: int, band_rows: int, contenders: int
) -> DataFrame:
    """Compute each line's band hashes and a ``sparse`` flag for long lines with many empty bins.

    Shingles are exploded directly into the aggregation, so codegen produces a single loop.
    A line's first shingle always passes the prefilter, so every line has an output row.
    """
    num_bins = num_bands * band_rows
    rng = random.Random(0)
    # Two bytes per character gives constant-time access to any shingle. Surrogate pairs count as two characters.
    encoded = lines.selectExpr(
        "id", "encode(make_valid_utf8(text), 'UTF-16BE') AS characters"
    )
    with_counts = encoded.selectExpr(
        "*", f"greatest((length(characters) >> 1) - {width - 1}, 1) AS shingles"
    )
    # If the bound were nullable, Spark would push a null check below the projection and encode every line twice.
    with_bounds = with_counts.selectExpr(
        "*", f"coalesce({contenders << 32}L DIV shingles, 0) AS bound"
    )
    # Spark treats spark_partition_id() as non-deterministic, which blocks predicate pushdown and avoids hashing twice.
    hash_expr = f"xxhash64(substring(characters, start, {2 * width})) | (spark_partition_id() & 0) AS hash"
    min_exprs = {
        f"bin{bin_index}": f"min(value) FILTER (WHERE bin = {bin_index})"
        for bin_index in range(num_bins)
    }
    signature = [
        _densify_sql(name, rng.sample(list(min_exprs), num_bins)) for name in min_exprs
    ]
    band_exprs = [
        f"xxhash64(xxhash64({', '.join(signature[band::num_bands])}), {band}) AS band{band}"
        for band in range(num_bands)
    ]
    filled_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in min_exprs)
    return (
        with_bounds.selectExpr(
            "*", "explode_outer(sequence(1, 2 * shingles, 2)) AS start"
        )
        .selectExpr("id", "shingles", "bound", "start", hash_expr)
        .filter("hash >>> 32 < bound OR start = 1")
        .selectExpr(
            "*",
            "hash >>> 32 AS value",
            f"int((hash & 65535) * {num_bins} >> 16) AS bin",
        )
        .groupBy("id")
        .agg(*named(**min_exprs, shingles="max(shingles) FILTER (WHERE start = 1)"))
        .selectExpr(
            "id",
            *band_exprs,
            f"shingles > {contenders} AND {filled_count_expr} < {num_bins * 9 // 10} AS sparse",
        )
    )


def _densify_sql(bin_name: str, fallback_bins: list[str]) -> str:
    """Build SQL that returns a bin's value or, if it is empty, the first non-null value in ``fallback_bins``.

    Only the first few fallbacks are compiled. The rest are wrapped in a lambda and cost nothing until evaluated.
    """
    inline_bins = fallback_bins[:_FIRST_LENDERS]
    lazy_bins = fallback_bins[_FIRST_LENDERS:]
    lazy_exprs = (
        [f"transform(array(0), once -> coalesce({', '.join(lazy_bins)}))[0]"]
        if lazy_bins
        else []
    )
    return f"coalesce({', '.join([bin_name, *inline_bins, *lazy_exprs])})"


def remove_repeated_lines(
    documents: DataFrame,
    width: int = 8,
    threshold: float = 0.8,
    band_rows: int = 4,
    recall: float = 0.99,
) -> DataFrame:
    """Deduplicate lines and return one row per document: ``doc_id, n_lines, n_removed`` and the remaining ``text``.

    Lines are split on line feeds and compared unchanged. Two lines are linked if their ``width``-character
    shingle sets have a Jaccard similarity of at least ``threshold``; a shorter line forms a single shingle.
    Pairs exactly at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and identical lines always. Each component keeps its first line by ``doc_id``, then line number.

    Blank lines are always kept. A null or empty text counts as one blank line. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    threshold_ratio = exact_ratio(threshold)
    num_bands = required_bands(threshold, band_rows, recall)
    texts = normalize_documents(documents)
    retained_lines = materialize_result(
        lambda: _lines_to_keep(texts, width, threshold_ratio, num_bands, band_rows),
        "kept-lines",
    )
    result_struct = let(
        F.split("text", "\n"),
        lambda lines: _filter_lines(lines, F.coalesce("kept", F.array())),
    )
    # Use a shuffle hash join: the line numbers are small, and a sort-merge join would have to buffer and sort the texts.
    return texts.join(retained_lines.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", F.inline(F.array(result_struct))
    )


def _lines_to_keep(
    texts: DataFrame,
    width: int,
    threshold_ratio: Fraction,
    num_bands: int,
    band_rows: int,
) -> DataFrame:
    """Return each document's ``kept`` array: the numbers of the lines that come first in their component."""
    exploded_lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    exploded_lines = exploded_lines.withColumnRenamed("line", "text").filter(
        ~is_blank(F.col("text"))
    )
    # Pack the position into one number, since Spark would sort all texts twice to find the minimum of a struct.
    position_expr = f"CAST(doc_id AS DECIMAL(19)) * {2**31} + line_no"
    first_occurrences = exploded_lines.groupBy("text").agg(
        *named(doc_id="min(doc_id)", line_no=f"min_by(line_no, {position_expr})")
    )
    lines = store(
        first_occurrences.selectExpr("monotonically_increasing_id() AS id", "*"),
        "lines",
    )

    buckets = minhash_bands(lines, width, num_bands, band_rows).selectExpr(
        "explode(buckets) AS bucket", "id"
    )
    jaccard = _LineJaccard(
        partial(character_shingles, width=width), threshold_ratio, width
    )
    components = similar_components(
        buckets, lines.select("id", "text"), jaccard, _SMALL_BUCKET
    )
    representatives = (
        lines.join(components, "id")
        .groupBy("component")
        .agg(*named(place="min(struct(doc_id, line_no))"))
    )
    # Repeat the inner join's implicit not-null filter so that both joins reuse the same shuffle.
    unmatched_lines = lines.filter("id IS NOT NULL").join(components, "id", "left_anti")
    retained_lines = unmatched_lines.select("doc_id", "line_no").union(
        representatives.select("place.*")
    )
    return retained_lines.groupBy("doc_id").agg(*named(kept="collect_list(line_no)"))


def _filter_lines(lines: Column, kept: Column) -> Column:
    """Keep blank lines and those whose numbers are in ``kept``, returning a struct of ``n_lines, n_removed, text``."""
    blank_line_nos = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda line_no: is_blank(lines[line_no]),
    )
    line_count = F.size(lines).cast("bigint")
    return let(
        F.sort_array(F.concat(kept, blank_line_nos)),
        lambda retained_line_nos: F.struct(
            line_count.alias("n_lines"),
            (line_count - F.size(retained_line_nos)).alias("n_removed"),
            F.concat_ws(
                "\n", F.transform(retained_line_nos, lambda line_no: lines[line_no])
            ).alias("text"),
        ),
    )
