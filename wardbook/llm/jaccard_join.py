"""Exact Jaccard self-join on word shingles, using partition-based signatures.

Sets in the same size band hash their shingles into the same segments. Two similar sets differ in at most H
shingles, so a set is guaranteed to find every match if it allocates H + 1 probe units across its segments:
one unit for an exact segment lookup, or two to also probe the segment's one-deletion neighbourhood. Units
are allocated to the shortest posting lists, which avoids boilerplate (Deng et al., "An efficient
partition based method for exact set similarity joins", 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm import arrays
from wardbook.llm.corpus import (
    normalize_documents,
    prefiltered_semi_join,
    prefiltered_anti_join,
    store,
    materialize_result,
    with_udf_fields,
)
from wardbook.llm.expressions import word_shingles
from wardbook.llm.linking import Jaccard, exact_ratio, similar_components, similar_pairs
from wardbook.operators.skew import lookup_join

# Deletion neighbourhoods need one index entry per shingle, so only every Nth segment has one.
_NEIGHBOURHOOD_EVERY = 4
_SEGMENT_KEYS = ["doc_id", "visiting", "segment"]


@dataclass(frozen=True)
class _PartitionScheme:
    """Partitions shingle sets into size bands and segments.

    A set is indexed in its own band and also probes the band below (``visiting``) if that could hold a match.
    """

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text and their offsets."""
        words = arrays.Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - self.width + 1, word_counts > 0)
        starts = arrays.ranges(words.offsets[:-1], shingle_counts)
        hashes = arrays.make_span_hasher(words.hashes())(
            starts, starts + np.repeat(word_counts.clip(max=self.width), shingle_counts)
        )
        offsets = arrays.lengths_to_offsets(shingle_counts)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        distinct_indices = arrays.run_starts(
            hashes, arrays.offsets_to_row_indices(offsets)
        )
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the size of the smaller."""
        return (
            smaller_sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper size bounds of each set's own band and of the lower band it probes (0 if none)."""
        growth = max(1.5, float(self.threshold) ** -2.5)
        bounds = [0, 1]
        while bounds[-1] < sizes.max():
            bounds.append(int(bounds[-1] * growth) + 1)
        band = np.searchsorted(bounds, sizes)
        own_band_max = np.take(bounds, band)
        lower_band_max = np.take(bounds, (band - 1).clip(min=0))
        return own_band_max, np.where(
            lower_band_max * self.threshold.denominator
            >= sizes * self.threshold.numerator,
            lower_band_max,
            0,
        )

    def measure(self, texts: pa.Array) -> pa.StructArray:
        sizes = np.diff(self.sets(texts)[1])
        lower_band_max = self.bands(sizes)[1]
        fields = [
            sizes,
            self.difference(sizes),
            np.where(lower_band_max > 0, self.difference(lower_band_max), -1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "own_difference", "visiting_difference"]
        )

    def entries(
        self, batch: pa.RecordBatch, complete: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield signatures for non-empty segments, plus empty segments and deletion neighbourhoods if ``complete``.

        ``spare`` is the number of probe units a set can leave unallocated.
        """
        hashes, offsets = self.sets(batch["text"])
        sizes = np.diff(offsets)
        for is_lower_band, band_max in enumerate(self.bands(sizes)):
            segment_counts = np.where(
                band_max > 0, self.difference(band_max) * 11 // 10 + 2, 0
            )
            total_units = segment_counts - (-segment_counts // _NEIGHBOURHOOD_EVERY)
            spare_units = total_units - self.difference(np.minimum(sizes, band_max)) - 1
            slot_offsets = arrays.lengths_to_offsets(segment_counts)
            token_counts = sizes * (band_max > 0)
            tokens = hashes[arrays.ranges(offsets[:-1], token_counts)]
            slots = (tokens >> 33).view(np.int64) * np.repeat(
                segment_counts, token_counts
            ) >> 31
            slots += np.repeat(slot_offsets[:-1], token_counts)
            slot_rows = arrays.offsets_to_row_indices(slot_offsets)
            segment_ids = np.arange(len(slot_rows)) - slot_offsets[slot_rows]
            signatures = arrays.mix64(band_max[slot_rows] << 32 | segment_ids)
            np.add.at(signatures, slots, tokens)

            exact_slots = (
                np.arange(len(slot_rows))
                if complete
                else np.flatnonzero(np.bincount(slots))
            )
            deleted_indices = (
                np.flatnonzero(segment_ids[slots] % _NEIGHBOURHOOD_EVERY == 0)
                if complete
                else exact_slots[:0]
            )
            entry_slots = np.concatenate([exact_slots, slots[deleted_indices]])
            yield pa.record_batch(
                {
                    "signature": np.concatenate(
                        [
                            signatures[exact_slots],
                            signatures[slots[deleted_indices]]
                            - tokens[deleted_indices],
                        ]
                    ).view(np.int64),
                    "doc_id": batch["doc_id"].take(slot_rows[entry_slots]),
                    "visiting": np.full(len(entry_slots), bool(is_lower_band)),
                    "segment": segment_ids[entry_slots].astype(np.int32),
                    "deleted": np.arange(len(entry_slots)) >= len(exact_slots),
                    "spare": spare_units[slot_rows[entry_slots]].astype(np.int32),
                }
            )

    def entries_of(self, texts: DataFrame, complete: bool) -> DataFrame:
        def generate_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_bytes(batches, 1 << 20):
                yield from self.entries(batch, complete)

        schema = "signature bigint, doc_id bigint, visiting boolean, segment int, deleted boolean, spare int"
        return texts.mapInArrow(generate_entries, schema)


@dataclass(frozen=True)
class _WordJaccard(Jaccard):
    """Verifies candidate pairs with Python sets, which are several times faster than Spark's on whole documents."""

    width: int

    def verify(self, text: Column, other_text: Column) -> Column:
        width, threshold = self.width, self.threshold

        def build_shingle_set(normalized_text: pa.Scalar) -> set[tuple]:
            words = normalized_text.as_buffer().to_pybytes().split()
            return set(zip(*(words[start:] for start in range(min(width, len(words))))))

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            left_shingles = build_shingle_set(left)
            right_shingles = build_shingle_set(right)
            overlap = len(left_shingles & right_shingles)
            return overlap >= threshold * (
                len(left_shingles) + len(right_shingles) - overlap
            )

        @F.arrow_udf("boolean")
        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(map(is_similar, left_texts, right_texts), pa.bool_())

        return verify_pairs(text, other_text)


def find_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Each document is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a shorter
    document forms a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, with no false negatives. Texts that are null or have no words are never linked.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    canonical_ids, buckets, candidates, jaccard = _generate_candidates(
        documents, width, threshold
    )
    components = similar_components(buckets, candidates, jaccard)
    return lookup_join(canonical_ids, components, ["id"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(component, id, doc_id) AS component_id"
    )


def count_links(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``n_links``, the exact number of other documents linked to it.

    Documents and links are defined as in ``find_near_duplicates``. Identical texts are compared once and weighted
    by their count. Distinct texts are compared pairwise, so the cost is quadratic in near-duplicate cluster size.
    """
    canonical_ids, buckets, candidates, jaccard = _generate_candidates(
        documents, width, threshold
    )
    copy_counts = store(
        canonical_ids.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*named(copies="count(*)")),
        "copy-counts",
    )
    pairs = store(similar_pairs(buckets, candidates, jaccard), "links")
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (id, partner)")
    edge_weights = lookup_join(
        directed_edges, copy_counts.toDF("partner", "links"), ["partner"], "inner"
    ).select("id", "links")
    link_counts = (
        edge_weights.union(copy_counts.selectExpr("id", "copies - 1"))
        .groupBy("id")
        .agg(*named(n_links="sum(links)"))
    )
    return lookup_join(canonical_ids, link_counts, ["id"]).selectExpr(
        "doc_id", "coalesce(n_links, 0) AS n_links"
    )


def _generate_candidates(
    documents: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame, Jaccard]:
    """Return each document's canonical ``id``, the candidate buckets, the candidate texts and the verifier.

    The canonical id is the smallest ``doc_id`` among exact duplicates.
    """
    scheme = _PartitionScheme(width, exact_ratio(threshold))
    texts = normalize_documents(documents)

    @F.arrow_udf("n_shingles bigint, own_difference bigint, visiting_difference bigint")
    def compute_set_stats(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scheme.measure(batch[chunk])
                for chunk in arrays.slice_by_bytes(batch, 1 << 20)
            ]
        )

    @F.arrow_udf("string")
    def normalize_text(batch: pa.Array) -> pa.Array:
        word_chunks = (
            arrays.Words.of(pc.ascii_lower(batch[chunk]))
            for chunk in arrays.slice_by_bytes(batch)
        )
        return pa.concat_arrays(
            [
                words.joined(np.arange(words.offsets[-1]), words.offsets)
                for words in word_chunks
            ]
        )

    set_stats = with_udf_fields(texts, compute_set_stats, "text").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    set_stats = store(set_stats.drop("text"), "set-sizes")
    digest_groups = set_stats.groupBy("digest").agg(
        *named(id="min(doc_id)", copies="count(*)")
    )
    digest_groups = store(
        digest_groups.filter("copies > 1").drop("copies"), "repeated-digests"
    )
    canonical_id_expr = F.expr("if(n_shingles > 0, coalesce(id, doc_id), NULL)")
    canonical_ids = store(
        lookup_join(set_stats, digest_groups, ["digest"])
        .withColumn("id", canonical_id_expr)
        .drop("digest"),
        "copies",
    )

    deduplicated = prefiltered_anti_join(
        texts, canonical_ids.filter("doc_id <> id"), "doc_id"
    )
    candidates = _prune_unmatchable_sets(
        deduplicated, canonical_ids.filter("doc_id = id"), scheme
    )
    candidates = store(
        prefiltered_semi_join(texts, candidates, "doc_id").withColumn(
            "text", normalize_text("text")
        ),
        "suspects",
    )
    buckets = materialize_result(
        lambda: _build_candidate_buckets(scheme.entries_of(candidates, complete=True)),
        "buckets",
    )
    jaccard = _WordJaccard(partial(word_shingles, width=width), scheme.threshold, width)
    return canonical_ids, buckets, candidates.toDF("id", "text"), jaccard


def _prune_unmatchable_sets(
    texts: DataFrame, set_stats: DataFrame, scheme: _PartitionScheme
) -> DataFrame:
    """Return the ids of sets that cannot allocate all their probe units to segments unique to them.

    Every other set has a zero-cost allocation that yields no candidates, so it need not be indexed.
    """
    by_signature = scheme.entries_of(texts, complete=False).groupBy("signature")
    unique_segments = by_signature.agg(
        *named(holders="count(*)", doc_id="min(doc_id)", visiting="min(visiting)")
    ).filter("holders = 1")
    unique_counts = unique_segments.groupBy("doc_id").agg(
        *named(at_home="count_if(NOT visiting)", below="count_if(visiting)")
    )
    may_match = "coalesce(at_home, 0) <= own_difference OR coalesce(below, 0) <= visiting_difference"
    return store(
        set_stats.join(unique_counts, "doc_id", "left")
        .filter(may_match)
        .select("doc_id"),
        "suspect-ids",
    )


def _build_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return ``bucket, id`` rows for each probed posting list, covering its members and the sets that probe it."""
    posting_aggs = named(
        wholes="count_if(NOT visiting AND NOT deleted)",
        deletions="count_if(NOT visiting AND deleted)",
        useful="count(*) > 1 AND NOT min(deleted)",
    )
    entries = store(entries, "index")
    posting_stats = entries.groupBy("signature").agg(*posting_aggs).filter("useful")
    hits = store(lookup_join(entries, posting_stats, ["signature"], "inner"), "hits")

    probes = hits.join(_allocate_units(hits), _SEGMENT_KEYS).filter(
        "units = 2 OR NOT deleted"
    )
    lookup_expr = "explode(if(units = 2 AND NOT deleted, array(false, true), array(false))) AS deleted"
    member_exprs = ["xxhash64(signature, deleted) AS bucket", "doc_id AS id"]
    probe_members = store(
        probes.selectExpr("signature", "doc_id", lookup_expr).selectExpr(*member_exprs),
        "lookups",
    )
    indexed_members = hits.filter("NOT visiting").selectExpr(*member_exprs)
    return (
        lookup_join(
            indexed_members,
            probe_members.select("bucket").distinct(),
            ["bucket"],
            "left_semi",
        )
        .union(probe_members)
        .distinct()
    )


def _allocate_units(hits: DataFrame) -> DataFrame:
    """Allocate probe ``units`` to segments with a non-zero cost, skipping each set's most expensive units."""
    cost_aggs = named(
        equal="sum(if(deleted, 0, wholes - int(NOT visiting)))",
        near="sum(if(deleted, wholes, deletions))",
        spare="min(spare)",
    )
    unit_costs = hits.repartition("doc_id").groupBy(*_SEGMENT_KEYS).agg(*cost_aggs)
    unit_costs = unit_costs.selectExpr(
        *_SEGMENT_KEYS, "spare", "stack(2, 1, equal, 2, equal + near) AS (unit, cost)"
    )
    unit_costs = unit_costs.filter(
        f"cost > 0 AND (unit = 1 OR segment % {_NEIGHBOURHOOD_EVERY} = 0)"
    )
    cost_window = Window.partitionBy("doc_id", "visiting").orderBy(
        F.desc("cost"), "segment", F.desc("unit")
    )
    allocated = unit_costs.withColumn("rank", F.row_number().over(cost_window)).filter(
        "rank > spare"
    )
    return allocated.groupBy(*_SEGMENT_KEYS).agg(*named(units="max(unit)"))
