"""Compute exact connected components of a Jaccard graph from candidate buckets, using only DataFrame functions.

An all-pairs comparison within a bucket would be quadratic for a large cluster of near-duplicates. Instead, each
member is first compared with one central pivot, which resolves most buckets. Buckets that still span
multiple components go through lossless filters, so no edge is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm.corpus import approx_semi_join, prefiltered_semi_join, store
from wardbook.llm.expressions import let
from wardbook.operators import skew
from wardbook.operators.graph import component_roots
from wardbook.operators.skew import lookup_join

_SKETCH = [f"sketch{word}" for word in range(16)]
# Approximate number of members per salt value when generating all pairs in a bucket.
_MEMBERS_PER_LANE = 100
# Approximate number of bucket keys collected and sorted in a single array.
_KEYS_PER_BUNDLE = 200_000
_TOKEN_FACTS = {"holders": "count(*)", "smallest": "min(size)"}


def exact_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so rounding never drops a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class Jaccard:
    """Jaccard similarity criterion, defined by a ``shingles`` function and a minimum similarity ``threshold``."""

    shingles: Callable[[Column], Column]
    threshold: Fraction

    def enough(self, shared: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their ``shared`` element count and summed sizes."""
        return (
            shared * (self.threshold.denominator + self.threshold.numerator)
            >= total_size * self.threshold.numerator
        )

    def verify(self, text: Column, other: Column) -> Column:
        """Check whether two texts meet the threshold by comparing their shingles exactly."""

        def meets_threshold(left: Column, right: Column) -> Column:
            # Skip deduplicating the shingles if the pair already passes with the raw sizes, which are an upper bound.
            raw_size = F.size(left).cast("bigint") + F.size(right)
            distinct_size = F.size(F.array_distinct(left)).cast("bigint") + F.size(
                F.array_distinct(right)
            )
            shared = F.size(F.array_intersect(left, right)).cast("bigint")
            return let(
                shared,
                lambda count: self.enough(count, raw_size)
                | self.enough(count, distinct_size),
            )

        return let(
            self.shingles(text),
            lambda left: let(
                self.shingles(other), lambda right: meets_threshold(left, right)
            ),
        )

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Filter to rows whose ``a_text`` and ``b_text`` meet the threshold."""
        return pairs.filter(self.verify(F.col("a_text"), F.col("b_text")))

    def tokens(self, text: Column) -> Column:
        """Return the tokens that represent a text's shingles in the filters applied before verification."""
        return self.shingles(text)


def similar_components(
    buckets: DataFrame, texts: DataFrame, jaccard: Jaccard, small_bucket: int = 0
) -> DataFrame:
    """Return the ``id`` of every linked text and its ``component``, the minimum id in its connected component.

    ``buckets`` has distinct ``bucket, id`` rows and ``texts`` has one ``id, text`` row per id; both should be
    materialised. Any two texts that share a bucket and meet the threshold end up in the same component, and
    every edge is verified by exact shingle comparison.

    ``small_bucket`` is an optimisation for short texts that each fall in few buckets; it does not affect the result.
    Buckets up to that size use only the bitmap filter, and larger ones are filtered against a template.
    """
    sizes = store(
        (_bucket_sizes_batched if small_bucket else _bucket_sizes)(buckets),
        "bucket-sizes",
    )
    # The original in a near-duplicate cluster appears in more of the cluster's large buckets than any copy does.
    centrality = F.sum("size").over(Window.partitionBy("id"))
    skew_source = (
        sizes if sizes.filter(f"size >= {skew.MIN_HOT_ROWS}").isEmpty() else buckets
    )
    members = lookup_join(
        approx_semi_join(buckets, sizes, "bucket"),
        sizes,
        ["bucket"],
        "inner",
        skew_source,
    )
    members = store(members.withColumn("centrality", centrality), "members")
    texts = store(prefiltered_semi_join(texts, members, "id"), "candidates")

    pivots = members.groupBy("bucket").agg(
        *named(b="min_by(id, struct(-centrality, id))")
    )
    pivot_pairs = (
        lookup_join(members, pivots, ["bucket"], "inner")
        .filter("id <> b")
        .selectExpr("id AS a", "b")
    )
    roots = component_roots(_verified(pivot_pairs, texts, jaccard)).toDF(
        "id", "component"
    )

    unresolved = store(_unresolved_members(members, roots), "unsettled")
    if unresolved.isEmpty():
        return roots
    candidates = _pairs_across_components(unresolved, texts, jaccard, small_bucket)
    cross_edges = store(_verified(candidates, texts, jaccard), "links")
    if cross_edges.isEmpty():
        return roots
    merged = component_roots(
        cross_edges.selectExpr("a_component AS a", "b_component AS b")
    )
    remapped = lookup_join(roots, merged.toDF("component", "root"), ["component"])
    return (
        remapped.selectExpr("id", "coalesce(root, component) AS component")
        .union(merged)
        .distinct()
    )


def similar_pairs(buckets: DataFrame, texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return all pairs ``a < b`` that share a bucket and meet the threshold. See ``similar_components`` for inputs."""
    sizes = buckets.groupBy("bucket").agg(*named(size="count(*)")).filter("size > 1")
    salt_counts = store(
        sizes.selectExpr("bucket", f"1 + size DIV {_MEMBERS_PER_LANE} AS lanes"),
        "bucket-lanes",
    )
    members = store(lookup_join(buckets, salt_counts, ["bucket"], "inner"), "members")
    replicated = members.selectExpr(
        "bucket", "explode(sequence(0L, lanes - 1)) AS lane", "id AS a"
    )
    salted = members.selectExpr(
        "bucket", "pmod(xxhash64(id), lanes) AS lane", "id AS b"
    )
    return _verified(
        replicated.join(salted, ["bucket", "lane"]).filter("a < b").select("a", "b"),
        texts,
        jaccard,
    )


def _bucket_sizes(buckets: DataFrame) -> DataFrame:
    """Return the member count, ``size``, of each ``bucket`` with more than one member."""
    return buckets.groupBy("bucket").agg(*named(size="count(*)")).filter("size > 1")


def _bucket_sizes_batched(buckets: DataFrame) -> DataFrame:
    """Compute the same result as ``_bucket_sizes``, more cheaply when nearly all buckets are singletons.

    Keys are shuffled in arrays instead of one row each, and sorting each array makes duplicates adjacent.
    More keys increase the batch count, not the batch size. Hot keys would skew their batch, so they are counted as rows.
    """
    total, is_hot = skew.count_and_hot_key_predicate(buckets, ["bucket"])
    non_hot = buckets if is_hot is None else buckets.filter(~is_hot)
    batch_id = F.pmod(F.xxhash64("bucket"), F.lit(1 + total // _KEYS_PER_BUNDLE))
    batches = non_hot.groupBy(batch_id).agg(
        *named(keys="sort_array(collect_list(bucket))")
    )
    adjacent_keys = batches.selectExpr(
        "inline(arrays_zip(keys, slice(keys, 2, size(keys)))) AS (bucket, next)"
    )
    sizes = (
        adjacent_keys.filter("bucket = next")
        .groupBy("bucket")
        .agg(*named(size="count(*) + 1"))
    )
    return (
        sizes if is_hot is None else sizes.union(_bucket_sizes(buckets.filter(is_hot)))
    )


def _verified(pairs: DataFrame, texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the distinct pairs ``a, b`` whose texts meet the threshold."""
    pairs = store(pairs.distinct(), "pairs")
    with_b_text = lookup_join(
        pairs, texts.selectExpr("id AS b", "text AS b_text"), ["b"], "left"
    )
    with_texts = lookup_join(
        with_b_text,
        texts.selectExpr("id AS a", "text AS a_text"),
        ["a"],
        "left",
        census=pairs,
    )
    return jaccard.similar(with_texts).select(*pairs.columns)


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and still have pairs to compare.

    Each row includes ``head``, the bucket's pivot (its most central member).
    """
    labelled = (
        members.filter("size > 2")
        .join(roots, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    mixed_buckets = store(
        _cross_component_keys(
            labelled, "bucket", head="min_by(id, struct(-centrality, id))"
        ),
        "divided",
    )
    return lookup_join(labelled, mixed_buckets, ["bucket"], "inner", census=members)


def _cross_component_keys(rows: DataFrame, key: str, **more: str) -> DataFrame:
    """Return keys that occur in multiple components, with ``leading``, the component of the key's most central row."""
    leading = "max_by(component, struct(centrality, component))"
    aggregations = named(
        leading=leading, contested="min(component) < max(component)", **more
    )
    return rows.groupBy(key).agg(*aggregations).filter("contested").drop("contested")


def _pairs_across_components(
    members: DataFrame, texts: DataFrame, jaccard: Jaccard, small_bucket: int
) -> DataFrame:
    """Generate cross-component candidate pairs ``a, b``, including all that share a bucket and meet the threshold.

    Each shingle flips one bit of its set's sketch, so the Hamming distance between two sketches is a lower bound
    on the size of the sets' symmetric difference (Sandes et al., "Bitmap filter", 2020).
    """
    # The pivot has already been compared with its whole bucket. Only large buckets still need it, for the template.
    members = members.filter(f"size > {small_bucket} OR id <> head")
    docs = members.select("id", "component").distinct().join(texts, "id")
    sketch_word_sql = "coalesce(bit_xor(1L << int(token & 63)) FILTER (WHERE token >>> 60 = {}), 0)".format
    sketch_aggs = named(
        **{name: sketch_word_sql(word) for word, name in enumerate(_SKETCH)}
    )
    sketches = (
        _entries(docs, jaccard).groupBy("id", "component", "size").agg(*sketch_aggs)
    )

    large_buckets = members.filter(f"size > {small_bucket}")
    entries = (_template_compressed_entries if small_bucket else _full_prefix_entries)(
        large_buckets, texts, jaccard
    )
    tokens = (_merge_shared_tokens if small_bucket else _shared_tokens)(entries)
    postings = members.filter(f"size <= {small_bucket}").selectExpr(
        "id", "bucket AS token", "leading", "1L AS lanes"
    )
    postings = postings.unionByName(
        _prefix_tokens(entries, tokens, jaccard), allowMissingColumns=True
    )
    postings = store(postings.join(sketches, "id"), "meetings")

    hamming_sql = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _SKETCH)
    max_overlap = F.expr(
        f"least(a.remaining, b.remaining, a.size, b.size, (a.size + b.size - ({hamming_sql})) DIV 2)"
    )
    can_match = jaccard.enough(max_overlap, F.expr("a.size + b.size"))
    # Every cross-component pair has a non-leading side, so the leading component is never joined with itself.
    replicated = postings.filter("component <> leading").selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    salted = postings.selectExpr("*", "pmod(xxhash64(id), lanes) AS lane")
    join_condition = F.expr(
        "a.token = b.token AND a.lane = b.lane AND a.component <> b.component"
    )
    is_canonical_order = F.expr("a.id < b.id OR b.component = b.leading")
    joined = replicated.alias("a").join(
        salted.alias("b"), join_condition & is_canonical_order & can_match
    )
    return joined.selectExpr(
        "a.id AS a",
        "b.id AS b",
        "a.component AS a_component",
        "b.component AS b_component",
    )


def _with_shingles(docs: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles`` and their count, ``size``."""
    shingled = docs.withColumn(
        "shingles", F.explode(F.array(jaccard.tokens(F.col("text"))))
    ).drop("text")
    # Use a separate generator: sharing one with the tokenising lambdas would make array_distinct run interpreted too.
    deduplicated = shingled.withColumn(
        "shingles", F.expr("explode(array(array_distinct(shingles)))")
    )
    return deduplicated.selectExpr("*", "bigint(size(shingles)) AS size")


def _entries(docs: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Explode each ``text`` into one row per distinct shingle, with its hash as ``token`` and the set's ``size``."""
    exploded = _with_shingles(docs, jaccard).selectExpr(
        "*", "explode(shingles) AS token"
    )
    return exploded.drop("shingles").withColumn("token", F.xxhash64("token"))


def _full_prefix_entries(
    members: DataFrame, texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Build prefix filter entries for the members, with one token of weight 1 per shingle."""
    docs = members.select("id", "component", "centrality").distinct().join(texts, "id")
    return store(_entries(docs, jaccard), "shingles").selectExpr(
        "*", "0L AS template", "1L AS weight"
    )


def _template_compressed_entries(
    members: DataFrame, texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Build prefix filter entries, collapsing all shingles shared with a template into one weighted token.

    Near-duplicates then need a row per shingle missing from the template, not per shingle. Any set is a valid
    template as long as the whole bucket uses the same one. A bucket uses the pivot of the largest bucket containing
    its own pivot, so most members have only one template, extended with any shingles that most of its members contain.
    """
    templates = (
        members.groupBy("id")
        .agg(F.expr("max_by(head, struct(size, head))"))
        .toDF("head", "template")
    )
    docs = lookup_join(members, templates, ["head"], "inner").select(
        "id", "component", "centrality", "template"
    )
    docs = store(docs.distinct(), "crowds")
    template_docs = docs.groupBy("template").agg(*named(crowd="count(*)"))
    template_docs = template_docs.join(
        texts.selectExpr("id AS template", "text AS original"), "template"
    )
    docs = lookup_join(
        docs.join(texts, "id"), template_docs, ["template"], "inner", census=docs
    )
    additions = F.explode(
        F.array(F.array_except("shingles", jaccard.tokens(F.col("original"))))
    )
    docs = _with_shingles(docs, jaccard).withColumn("departures", additions)
    docs = store(docs.drop("shingles", "original"), "departures")
    rare_additions = F.expr(
        "explode(array(coalesce(array_except(departures, usual), departures)))"
    )
    diffs = lookup_join(
        docs, _common_template_additions(docs), ["template"]
    ).withColumn("novel", rare_additions)
    diffs = diffs.selectExpr("*", "size - size(novel) AS common")
    entries = diffs.selectExpr(
        "*", "explode(array_append(novel, NULL)) AS shingle"
    ).select(
        *("id", "component", "centrality", "template", "size"),
        *named(
            token="xxhash64(template, shingle)", weight="if(shingle IS NULL, common, 1)"
        ),
    )
    return store(entries, "shingles")


def _common_template_additions(docs: DataFrame) -> DataFrame:
    """For each ``template``, collect as ``usual`` the shingles absent from its text but in over half of its members.

    The template text is usually a near-duplicate itself. Without this, all members would join on every edited shingle.
    """
    additions = docs.selectExpr("template", "crowd", "explode(departures) AS shingle")
    frequent = (
        additions.groupBy("template", "crowd", "shingle")
        .count()
        .filter("2 * count > crowd")
    )
    return store(
        frequent.groupBy("template").agg(*named(usual="collect_list(shingle)")),
        "usual-departures",
    )


def _shared_tokens(entries: DataFrame) -> DataFrame:
    """Return the tokens that occur in multiple components, each with a multiplicity (``stands_for``) of 1."""
    return _cross_component_keys(entries, "token", **_TOKEN_FACTS).selectExpr(
        "*", "1L AS stands_for"
    )


def _merge_shared_tokens(entries: DataFrame) -> DataFrame:
    """Like ``_shared_tokens``, but merge tokens with identical posting lists into the smallest such token.

    ``stands_for`` counts the merged tokens. Sets then join once per shared passage instead of once per shingle.
    """
    postings_fingerprint = (
        "struct(min(id), max(id), bit_xor(xxhash64(id, template, weight)))"
    )
    tokens = _cross_component_keys(
        entries, "token", held_by=postings_fingerprint, **_TOKEN_FACTS
    )
    return tokens.groupBy("held_by", "leading", *_TOKEN_FACTS).agg(
        *named(token="min(token)", stands_for="count(*)")
    )


def _prefix_tokens(
    entries: DataFrame, tokens: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return each set's prefix: the ``tokens`` that could be the rarest shared with a similar set in another component.

    From that token on, the overlap is bounded by either set's ``remaining`` weight (Xiao et al., "Efficient
    similarity joins for near duplicate detection", 2008). ``lanes`` is the salt count used to spread out hot tokens.
    """
    frequency_window = Window.partitionBy("id", "template").orderBy(
        F.desc("holders"), "token"
    )
    joined = lookup_join(
        entries.select("id", "template", "size", "token", "weight"),
        tokens,
        ["token"],
        "inner",
    )
    weight = F.col("weight") * F.col("stands_for")
    remaining = F.sum(weight).over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numerator, denominator = jaccard.threshold.as_integer_ratio()
    min_match_size = F.expr(f"greatest(smallest, size * {numerator} DIV {denominator})")
    can_match = jaccard.enough(F.col("remaining"), F.col("size") + min_match_size)
    prefixes = joined.withColumn("remaining", remaining).filter(can_match)
    return prefixes.selectExpr(
        "id",
        "token",
        "leading",
        "remaining",
        f"1 + holders DIV {skew.MIN_HOT_ROWS} AS lanes",
    )
