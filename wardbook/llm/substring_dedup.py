"""Substring deduplication: remove long passages seen in an earlier document, using sharded suffix automata.

Text is streamed through a reference shard's automaton to compute matching statistics, and maximal matches of at
least the threshold length are removed. Matching every document against every shard would be quadratic, so
fingerprints first identify candidate passages and the shard to match each one against. Fingerprints are only
used for routing: an automaton verifies every removal against the actual words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm import arrays
from wardbook.llm.corpus import (
    normalize_documents,
    approx_semi_join,
    prefiltered_semi_join,
    store,
    materialize_result,
    prefiltered_left_join,
)
from wardbook.llm.suffix_automaton import SuffixAutomaton
from wardbook.operators.skew import lookup_join

_BATCH_BYTES = 1 << 20
# Anchor runs and candidate passages are split into chunks of at most this many windows.
_PIECE_WINDOWS = 512
# A long document's passages are distributed across shards in sections of this many words.
_SECTION_WORDS = 20_000
# Approximate number of probe words per task, as a multiple of the shard size.
_LOAD_FACTOR = 4
_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document: ``doc_id, n_words, n_removed``, the removed ``spans`` and the remaining ``text``.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in the original text
    of a document with a smaller id. Words are split on ASCII whitespace and compared without normalisation;
    the remaining words are joined with single spaces. ``spans`` uses zero-based word offsets. Repeats within a
    single document are kept. Null text has no words. Rows with a null id are dropped, and rows with the same
    id count once.

    Each shard holds about ``shard_words`` words. The most heavily probed automata, up to ``broadcast_bytes``
    in total, are broadcast to every task; the rest are sent only to the tasks that need them.
    Neither setting affects the result.
    """
    texts = normalize_documents(documents)

    def find_duplicate_spans() -> DataFrame:
        passages = materialize_result(
            lambda: _candidate_passages(texts, min_words), "passages"
        )
        return _collect_spans(
            _match_spans(passages, min_words, shard_words, broadcast_bytes)
        )

    spans = materialize_result(find_duplicate_spans, "spans")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
            words = arrays.Words.of(batch["text"])
            starts, stops = arrays.merge_spans(*_flatten_spans(batch, words)[1:])
            removed = arrays.ranges(starts, stops - starts)
            removed_offsets = np.searchsorted(removed, words.offsets)
            span_offsets = np.searchsorted(starts, words.offsets)
            doc_starts = words.offsets[arrays.offsets_to_row_indices(span_offsets)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_removed": np.diff(removed_offsets),
                    "spans": arrays.to_struct_list_array(
                        span_offsets, start=starts - doc_starts, stop=stops - doc_starts
                    ),
                    "text": words.joined(
                        np.delete(np.arange(words.offsets[-1]), removed),
                        words.offsets - removed_offsets,
                    ),
                }
            )

    schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>"
    return prefiltered_left_join(texts, spans, "doc_id").mapInArrow(
        remove_spans, f"{schema}, text string"
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a list. Its size is bounded by a few spans per word."""
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*spans.drop("doc_id").columns)).alias("spans")
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return texts.join(_collect_spans(spans), "doc_id")


def _flatten_spans(
    batch: pa.RecordBatch, words: arrays.Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its batch-relative start and stop word offsets."""
    rows = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        )
    )
    spans = batch["spans"].flatten()
    return rows, *(
        spans.field(name).to_numpy() + words.offsets[rows] for name in ("start", "stop")
    )


def _span_rows(
    batch: pa.RecordBatch,
    words: arrays.Words,
    starts: np.ndarray,
    stops: np.ndarray,
    **extra_cols: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Convert batch-relative spans to document-relative ``doc_id, start, stop`` rows."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    doc_starts = words.offsets[rows] - (
        batch["start"].to_numpy()[rows] if "start" in batch.column_names else 0
    )
    spans = {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts - doc_starts,
        "stop": stops - doc_starts,
    }
    return pa.record_batch(spans | extra_cols)


def _split_spans(
    starts: np.ndarray, stops: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks that overlap to keep every window intact; return their bounds and parent span indices."""
    chunk_counts = (stops - starts - window_size) // _PIECE_WINDOWS + 1
    span_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_starts = (
        starts[span_indices] + arrays.ranges(0 * starts, chunk_counts) * _PIECE_WINDOWS
    )
    return (
        chunk_starts,
        np.minimum(
            chunk_starts + _PIECE_WINDOWS + window_size - 1, stops[span_indices]
        ),
        span_indices,
    )


def _anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return runs of consecutive windows that share an ``anchor``, with a ``fingerprint`` of each run's words.

    A window's anchor is its minimizer: the smallest hash of its n-grams of half the window size.
    Identical windows therefore have the same anchor.
    """

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
            words = arrays.Words.of(batch["text"])
            width = (window_size + 1) // 2
            hash_spans = arrays.make_span_hasher(words.hashes())
            pos = np.arange(words.offsets[-1] - width + 1)
            min_hashes = hash_spans(pos, pos + width).view(np.int64)
            while step := min(width - (window_size - 1) // 2, window_size - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            pos = arrays.ranges(
                words.offsets[:-1],
                (np.diff(words.offsets) - window_size + 1).clip(min=0),
            )
            runs = arrays.run_starts(
                min_hashes[pos], arrays.offsets_to_row_indices(words.offsets)[pos]
            )
            starts, stops, _ = _split_spans(
                pos[runs],
                pos[runs] + np.diff(runs, append=len(pos)) + window_size - 1,
                window_size,
            )
            fingerprints = hash_spans(starts, stops).view(np.int64)
            yield _span_rows(
                batch,
                words,
                starts,
                stops,
                fingerprint=fingerprints,
                anchor=min_hashes[starts],
            )

    return texts.mapInArrow(
        winnow, f"{_SPAN_SCHEMA}, fingerprint bigint, anchor bigint"
    )


def _fingerprint_windows(
    texts: DataFrame, spans: DataFrame, window_size: int
) -> DataFrame:
    """Return every sliding window in the given spans, with its ``fingerprint``."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, _BATCH_BYTES):
            words = arrays.Words.of(batch["text"])
            _, starts, stops = _flatten_spans(batch, words)
            pos = arrays.ranges(starts, stops - starts - window_size + 1)
            fingerprints = arrays.make_span_hasher(words.hashes())(
                pos, pos + window_size
            ).view(np.int64)
            yield _span_rows(
                batch, words, pos, pos + window_size, fingerprint=fingerprints
            )

    return _with_spans(texts, spans).mapInArrow(
        explode_windows, f"{_SPAN_SCHEMA}, fingerprint bigint"
    )


def _first_occurrences(spans: DataFrame) -> DataFrame:
    """Return the first ``doc_id, start, stop``, as ``source``, of each fingerprint found in multiple documents."""
    occurrences = spans.groupBy("fingerprint").agg(
        *named(source="min(struct(doc_id, start, stop))", last="max(doc_id)")
    )
    return store(occurrences.filter("source.doc_id < last").drop("last"), "sources")


def _selective_join(spans: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``spans`` to a lookup table that covers a small fraction of the keys, then drop the join key."""
    return lookup_join(
        approx_semi_join(spans, lookup, join_key),
        lookup,
        [join_key],
        "inner",
        census=spans,
    ).drop(join_key)


def _shared_anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the runs whose anchor occurs in multiple documents, with their ``source``.

    ``varied`` is true if the anchor's runs have more than one distinct fingerprint.
    """
    runs = store(_anchor_runs(texts, window_size), "stretches")
    agg_exprs = named(
        shared="min(doc_id) < max(doc_id)", varied="min(fingerprint) < max(fingerprint)"
    )
    anchors = store(
        runs.groupBy("anchor").agg(*agg_exprs).filter("shared").drop("shared"),
        "anchors",
    )
    shared_runs = store(_selective_join(runs, anchors, "anchor"), "shared-stretches")
    return lookup_join(
        shared_runs, _first_occurrences(shared_runs), ["fingerprint"]
    ).drop("fingerprint")


def _candidate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return first (``is_reference``) and later occurrences; passages to be compared share a ``section`` key.

    A run that occurs in full in an earlier document is routed to that occurrence. Individual windows are
    fingerprinted only where runs share an anchor but differ, which happens at the boundaries of repeated passages.
    """
    candidates = materialize_result(
        lambda: _shared_anchor_runs(texts, window_size), "candidates"
    )
    candidate_docs = store(
        prefiltered_semi_join(texts, candidates, "doc_id"), "suspects"
    )

    boundary_runs = candidates.filter(
        "varied AND (source IS NULL OR source.doc_id = doc_id)"
    ).select("doc_id", "start", "stop")
    windows = store(
        _fingerprint_windows(candidate_docs, boundary_runs, window_size), "windows"
    )
    windows = _selective_join(windows, _first_occurrences(windows), "fingerprint")
    duplicates = candidates.unionByName(windows, allowMissingColumns=True).filter(
        "source.doc_id < doc_id"
    )
    routed_spans = duplicates.selectExpr(
        f"xxhash64(source.doc_id, source.start DIV {_SECTION_WORDS}) AS section",
        "stack(2, false, doc_id, start, stop, true, source.doc_id, source.start, source.stop)"
        " AS (is_reference, doc_id, start, stop)",
    )
    routed_spans = store(routed_spans.distinct(), "wanted")

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            words = arrays.Words.of(batch["text"])
            spans = batch["spans"].flatten()
            _, starts, stops = _flatten_spans(batch, words)
            keys = spans.field("section").to_numpy() & ~1 | spans.field(
                "is_reference"
            ).to_numpy(zero_copy_only=False)
            keys, key_idx = np.unique(keys, return_inverse=True)
            # Give each (section, is_reference) key its own offset range so that only spans with the same key merge.
            stride = words.offsets[-1] + 1
            starts, stops, _ = _split_spans(
                *arrays.merge_spans(
                    starts + key_idx * stride, stops + key_idx * stride
                ),
                window_size,
            )
            keys = keys[starts // stride]
            starts = starts % stride
            stops = stops % stride
            text = words.joined(
                arrays.ranges(starts, stops - starts),
                arrays.lengths_to_offsets(stops - starts),
            )
            yield _span_rows(
                batch,
                words,
                starts,
                stops,
                section=keys >> 1,
                is_reference=keys & 1 > 0,
                text=text,
            )

    return _with_spans(candidate_docs, routed_spans).mapInArrow(
        extract_passages,
        f"{_SPAN_SCHEMA}, section bigint, is_reference boolean, text string",
    )


def _match_spans(
    passages: DataFrame, window_size: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    """Build each shard's automaton on an executor and probe it with the later occurrences."""
    reference_words = (
        passages.filter("is_reference")
        .selectExpr("coalesce(sum(stop - start), 0)")
        .first()[0]
    )
    passages = passages.withColumn(
        "shard", F.pmod("section", F.lit(reference_words // shard_words + 1))
    )
    probes = passages.filter("NOT is_reference").select(
        "shard", "doc_id", "start", "stop", "text"
    )

    def build_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [SuffixAutomaton.of(shard).to_bytes()],
            }
        )

    references = passages.filter("is_reference").select("shard", "doc_id", "text")
    automata = references.groupBy("shard").applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    )
    automata = store(
        automata.withColumn("bytes", F.length("automaton")), "automata", large_rows=True
    )
    shard_load = (
        probes.groupBy("shard")
        .agg(*named(words="sum(stop - start)"))
        .join(automata.drop("automaton"), "shard")
    )
    shard_load = store(
        shard_load.withColumn(
            "tasks", F.expr(f"words DIV {_LOAD_FACTOR * shard_words} + 1")
        ),
        "demand",
    )
    hot_shards = shard_load.orderBy(F.desc("words"), "shard").take(64)
    cumulative_bytes = np.cumsum([row.bytes for row in hot_shards])
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row in hot_shards[
                : cumulative_bytes.searchsorted(broadcast_bytes, "right")
            ]
        ]
    )
    broadcast_rows = automata.filter(is_broadcast).collect()
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in broadcast_rows}
    )

    def match_batch(automaton_bytes: bytes, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = arrays.Words.of(batch["text"])
        match_lengths = SuffixAutomaton.from_bytes(automaton_bytes).matching_statistics(
            words, batch["doc_id"].to_numpy()
        )
        stops = np.flatnonzero(match_lengths >= window_size) + 1
        return _span_rows(
            batch, words, *arrays.merge_spans(stops - match_lengths[stops - 1], stops)
        )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, 8 * _BATCH_BYTES):
            for shard in batch["shard"].unique():
                yield match_batch(
                    broadcast_automata.value[shard.as_py()],
                    batch.filter(pc.equal(batch["shard"], shard)),
                )

    def match_cogroup(automaton: pa.Table, task_probes: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [column.combine_chunks() for column in task_probes.columns],
            task_probes.column_names,
        )
        return pa.Table.from_batches(
            [match_batch(automaton["automaton"][0].as_py(), batch)]
        )

    task_counts = shard_load.select("shard", "tasks")
    replicas = automata.filter(~is_broadcast).join(task_counts, "shard")
    replicas = replicas.selectExpr(
        "shard", "explode(sequence(0L, tasks - 1)) AS task", "automaton"
    )
    salted_probes = lookup_join(
        probes.filter(~is_broadcast), task_counts, ["shard"], "inner"
    )
    salted_probes = salted_probes.selectExpr(
        "shard",
        "pmod(xxhash64(doc_id, start), tasks) AS task",
        "doc_id",
        "start",
        "text",
    )
    cogroup_matches = (
        replicas.groupBy("shard", "task")
        .cogroup(salted_probes.groupBy("shard", "task"))
        .applyInArrow(match_cogroup, _SPAN_SCHEMA)
    )
    return (
        probes.filter(is_broadcast)
        .mapInArrow(match_broadcast, _SPAN_SCHEMA)
        .union(cogroup_matches)
    )
