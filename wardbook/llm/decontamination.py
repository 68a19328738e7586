"""Detect benchmark contamination in documents using approximate matching with a bounded edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string that stays or
advances based on a random bit for each step and character. Walks misaligned by an edit quickly
resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few steps gives a
locality-sensitive hash (LSH) key, with repetitions added until the measured recall meets the target. Item-sized
document windows are looked up by these keys, and each candidate is verified by exact edit distance.
A lossless q-gram prefilter leaves few windows to embed. It only prunes candidates and never confirms a match.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm import arrays
from wardbook.llm.corpus import normalize_documents, store
from wardbook.operators.ordered import with_running_aggregates, sum_before

# Characters between window starts. Items are indexed at this many shifts, so one always aligns.
_STRIDE = 8
# Items share a window size if their lengths differ by less than this factor.
_SIZE_STEP = 1.15
# Items that allow more edits are indexed in segments, so at least one segment stays within this limit.
_EDITS_PER_WINDOW = 20
_LONGEST_WINDOW = 1_000
# Shorter items leave too small a window after shifting, so they go straight to exact edit distance.
_SHORTEST_EMBEDDED = 3 * _STRIDE
# Each sampled step contributes about four bits, which makes random collisions between windows rare.
_SAMPLES = 6
_TRIALS = 300
_MAX_REPETITIONS = 4_096
_WALKERS = 1 << 16
_SCREENED_AT_ONCE = 1 << 15
# Above this many q-grams the prefilter uses smaller chunks, since each position matches more q-grams.
_FEW_PIECES = 1 << 16
# An item index and a position are packed into one integer. The position is negative if a text starts mid-item.
_PLACE_BITS = 36
_FIRST_PLACE = 1 << 34
# Scripts written without spaces: Thai to Myanmar, Khmer, kana and Chinese characters, as half-open ranges.
_UNSPACED = np.ravel(
    [
        (0xE00, 0x10A0),
        (0x1780, 0x1800),
        (0x3000, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)

# Text index, item index, and the start and stop offsets of a span of that text.
_Span = tuple[int, int, int, int]


def _text(codepoints: np.ndarray) -> str:
    return codepoints.tobytes().decode("utf-32-le")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring (Myers's bit-vector algorithm, 1999)."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _count_missing_trigrams(pattern: str, text: str) -> int:
    """Count the trigrams of ``pattern`` that are missing from ``text``. Each edit affects at most three."""
    text_trigrams = set(zip(text, text[1:], text[2:]))
    return sum(
        trigram not in text_trigrams
        for trigram in zip(pattern, pattern[1:], pattern[2:])
    )


def _encode_windows(
    codepoints: np.ndarray, starts: np.ndarray, limits: np.ndarray, size: int
) -> np.ndarray:
    """Encode each window as a zero-terminated row of symbols from 1 to 63, zero-padded past the end of its text."""
    positions = starts[:, None] + np.arange(size + 1)
    in_bounds = positions < np.minimum(limits, starts + size)[:, None]
    return ((codepoints.take(positions, mode="clip") % 63 + 1) * in_bounds).astype(
        np.uint8
    )


@dataclass(frozen=True)
class _Walks:
    """Random parameters for CGK embedding and sampling, with one row per step and one column per repetition.

    Bit ``s`` of a ``coins`` entry decides whether the walk advances past symbol ``s``. Unsampled steps have factor 0.
    """

    coins: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, size: int, repetitions: range) -> "_Walks":
        """Generate parameters seeded by repetition index, so tasks only need the number of repetitions."""
        coins, factors = np.zeros((2, 2 * size, len(repetitions)), np.int64)
        for column, repetition in enumerate(repetitions):
            rng = np.random.default_rng([size, repetition])
            coins[:, column] = rng.integers(0, 1 << 63, 2 * size) << 1
            factors[rng.integers(0, 2 * size, _SAMPLES), column] = rng.integers(
                1, 1 << 63, _SAMPLES
            )
        return cls(coins, factors)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys, with one row per repetition and one column per window."""
        symbols = windows.ravel()
        positions = np.tile(
            np.arange(len(windows)) * windows.shape[1], (self.coins.shape[1], 1)
        )
        keys = np.zeros_like(positions)
        for coins, factors in zip(self.coins[:, :, None], self.factors, strict=True):
            current_symbols = symbols[positions]
            for repetition in factors.nonzero()[0]:
                keys[repetition] += factors[repetition] * (
                    current_symbols[repetition] + 1
                )
            positions += coins >> current_symbols & 1
        return keys

    def meetings(
        self, queries: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of windows in ``queries`` and ``indexed`` whose LSH keys collide in any repetition."""
        step = _WALKERS // max(self.coins.shape[1], 16)
        keys = np.hstack(
            [
                self.keys(indexed[start : start + step])
                for start in range(0, len(indexed), step)
            ]
        ).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        window_ids = order % len(indexed)
        for start in range(0, len(queries), step):
            query_keys = self.keys(queries[start : start + step])
            low = np.searchsorted(keys, query_keys.ravel())
            counts = np.searchsorted(keys, query_keys.ravel(), "right") - low
            query_ids = start + np.repeat(
                np.arange(query_keys.size) % query_keys.shape[1], counts
            )
            yield from set(
                zip(
                    query_ids.tolist(),
                    window_ids[arrays.ranges(low, counts)].tolist(),
                    strict=True,
                )
            )


def _repetitions_for(recall: float, originals: np.ndarray, n_edits: int) -> int:
    """Estimate the LSH repetitions needed to reach ``recall`` on randomly edited copies of ``originals``."""
    size = originals.shape[1] - 1
    rng = np.random.default_rng(0)
    copies = np.array(
        [_edited(window[:-1].tolist(), n_edits, rng) for window in originals], np.uint8
    )
    missed, repetitions = np.arange(len(originals)), 0
    while len(missed) > (1 - recall) * len(originals):
        if repetitions >= _MAX_REPETITIONS:
            raise ValueError(
                f"{repetitions} repetitions do not reach a recall of {recall}"
            )
        walks = _Walks.draw(
            size, range(repetitions, repetitions := repetitions + 8 + repetitions // 2)
        )
        missed = missed[
            (walks.keys(originals[missed]) != walks.keys(copies[missed])).all(axis=0)
        ]
    return repetitions


def _edited(symbols: list[int], n_edits: int, rng: np.random.Generator) -> list[int]:
    size = len(symbols)
    for position, edit_type, symbol in rng.integers(
        (0, 0, 1), (size, 3, 64), (n_edits, 3)
    ).tolist():
        symbols[position : position + (edit_type > 0)] = [symbol] * (edit_type < 2)
    return (symbols + [0] * size)[:size] + [0]


@dataclass(frozen=True)
class _WindowGroup:
    """Items that share a window ``size``. ``places`` maps each item to the start offsets of its windows."""

    size: int
    repetitions: int
    places: dict[int, np.ndarray]

    @cached_property
    def first_walk(self) -> _Walks:
        """The first repetition. It finds all exact matches, so the others run only on the remaining candidates."""
        return _Walks.draw(self.size, range(self.repetitions)[:1])

    @cached_property
    def other_walks(self) -> _Walks:
        return _Walks.draw(self.size, range(1, self.repetitions))


class _QGramFilter:
    """Prefilter that finds candidate spans using each item's non-overlapping q-grams.

    An edit changes at most one q-gram and shifts later ones by at most one character. A match with ``k`` edits
    therefore retains all but ``k`` q-grams, at shifts within ``k`` of each other, so there are no false negatives.
    """

    def __init__(
        self,
        codepoints: np.ndarray,
        offsets: np.ndarray,
        items: np.ndarray,
        max_edits: np.ndarray,
        gram: int,
    ):
        self.gram, lengths = gram, np.diff(offsets) - 2
        self.allowed, self.needed, self.longest = (
            max_edits,
            lengths // self.gram - max_edits,
            lengths + max_edits,
        )
        counts = lengths[items] // self.gram
        gram_items = np.repeat(items, counts)
        shifts = 1 + self.gram * arrays.ranges(np.zeros_like(counts), counts)
        self.bits = min(len(gram_items).bit_length() + 6, 24)
        slots = self._slots(codepoints)[offsets[gram_items] + shifts]
        self.bounds = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.used = np.diff(self.bounds) > 0
        self.origins = ((gram_items << _PLACE_BITS) + _FIRST_PLACE - shifts)[
            np.argsort(slots)
        ]
        self.reach = int(self.longest[items].max(initial=0))

    def _slots(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram starting at each position."""
        hashes = np.zeros(max(len(codepoints) - self.gram + 1, 0), np.uint32)
        for shift in range(self.gram):
            hashes += codepoints[shift : shift + len(hashes)]
            hashes *= 0x9E3779B1
        return hashes >> 32 - self.bits

    def passing(self, codepoints: np.ndarray) -> np.ndarray:
        """Return candidate spans as ``(item, start, stop)`` rows. Every match lies within one of its item's spans."""
        step = max(
            _SCREENED_AT_ONCE // (1 + len(self.origins) // _FEW_PIECES), self.reach
        )
        passed = [np.zeros(0, np.int64)]
        for start in range(0, len(codepoints), step):
            slots = self._slots(codepoints[start : start + step + self.reach])
            hits = np.flatnonzero(self.used.take(slots))
            low = self.bounds.take(slots[hits])
            counts = self.bounds.take(slots[hits] + 1) - low
            votes = np.sort(
                self.origins[arrays.ranges(low, counts)]
                + np.repeat(start + hits, counts)
            )
            items = votes >> _PLACE_BITS
            last = np.arange(-1, len(votes) - 1) + self.needed[items]
            passed.append(
                votes[
                    (last < len(votes))
                    & (votes.take(last, mode="clip") - votes <= self.allowed[items])
                ]
            )
        votes = np.concatenate(passed)
        items = votes >> _PLACE_BITS
        spans = arrays.merge_spans(
            votes - self.allowed[items], votes + self.longest[items] + 2
        )
        positions = (np.array(spans) % (1 << _PLACE_BITS) - _FIRST_PLACE).clip(
            0, len(codepoints)
        )
        return np.column_stack([spans[0] >> _PLACE_BITS, *positions])


class _ExactPhraseMatcher:
    """Whole-word matcher for short items that allow no edits. A match inside another word would be a false positive.

    Word boundaries are spaces and either side of any character from a script written without spaces.
    """

    def __init__(self, codepoints: np.ndarray, offsets: np.ndarray, items: np.ndarray):
        self.items = defaultdict(list)
        self.hashes = defaultdict(list)
        starts = offsets[items] + 1
        stops = offsets[items + 1] - 1
        for item, start, stop, hashed in zip(
            items.tolist(),
            starts,
            stops,
            arrays.make_span_hasher(codepoints)(starts, stops),
        ):
            self.items[codepoints[start:stop].tobytes()].append(item)
            self.hashes[stop - start].append(hashed)

    def held(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(text index, item index)`` for each occurrence of an item in a text."""
        if not self.items:
            return
        is_boundary = (codepoints == arrays.SPACE) | (
            _UNSPACED.searchsorted(codepoints, "right") % 2 == 1
        )
        breaks_after = is_boundary[:-1] | is_boundary[1:]
        hasher = arrays.make_span_hasher(codepoints)
        for length, hashes in self.hashes.items():
            starts = np.flatnonzero(breaks_after[:-length] & breaks_after[length:]) + 1
            starts = starts[np.isin(hasher(starts, starts + length), hashes)]
            for start, text in zip(
                starts.tolist(), (offsets.searchsorted(starts, "right") - 1).tolist()
            ):
                yield from (
                    (text, item)
                    for item in self.items.get(
                        codepoints[start : start + length].tobytes(), ()
                    )
                )


class BenchmarkIndex:
    """Index for finding approximate matches of benchmark items in texts.

    Stores little more than the item text; prefilters and LSH keys are built lazily in each task. If ``screened``
    is false, every window of every text is embedded and looked up against the windows of all items.
    """

    def __init__(
        self,
        item_ids: list[int],
        texts: list[str],
        max_edit_rate: float,
        recall: float,
        screened: bool = True,
    ):
        codepoints, self.offsets = arrays.normalize_characters(texts)
        self.item_ids = item_ids
        self.content = _text(codepoints)
        self.screened = screened
        lengths = np.diff(self.offsets) - 2
        self.allowed = np.floor(lengths.clip(0) * max_edit_rate + 1e-9).astype(int)
        self.wordless_ids = [item_ids[item] for item in np.flatnonzero(lengths <= 0)]
        is_phrase = (lengths < _STRIDE) & (self.allowed == 0)
        is_embedded = lengths >= _SHORTEST_EMBEDDED
        self.phrases = _ExactPhraseMatcher(
            codepoints, self.offsets, np.flatnonzero(is_phrase & (lengths > 0))
        )
        # Choose q so that about a quarter of the q-grams, and at least one per item, remain intact in any match.
        q_sizes = np.minimum(
            int(np.clip(0.75 / (max_edit_rate + 1e-9) + 0.01, 2, 12)),
            lengths // (self.allowed + 1),
        )
        self.grams = q_sizes * (~is_phrase & (screened | ~is_embedded))
        self.is_embedded = is_embedded

        starts = defaultdict(dict)
        max_edits = defaultdict(int)
        for item in np.flatnonzero(is_embedded).tolist():
            n_segs = 1 + max(
                self.allowed[item] // (_EDITS_PER_WINDOW + 1),
                lengths[item] // _LONGEST_WINDOW,
            )
            seg_len = lengths[item] // n_segs
            size = int(_SIZE_STEP ** int(math.log(seg_len - _STRIDE + 1, _SIZE_STEP)))
            starts[size][item] = (
                self.offsets[item]
                + 1
                + np.add.outer(np.arange(n_segs) * seg_len, range(_STRIDE)).ravel()
            )
            max_edits[size] = max(max_edits[size], self.allowed[item] // n_segs)
        self.families = []
        for size, item_starts in starts.items():
            trials = np.random.default_rng(0).choice(
                np.concatenate(list(item_starts.values())), _TRIALS
            )
            n_reps = _repetitions_for(
                recall,
                _encode_windows(codepoints, trials, trials + size, size),
                max_edits[size],
            )
            self.families.append(_WindowGroup(size, n_reps, item_starts))

    @cached_property
    def points(self) -> np.ndarray:
        return arrays.code_points([self.content])[0]

    @cached_property
    def screens(self) -> list[_QGramFilter]:
        q_sizes = np.unique(self.grams[self.grams > 0]).tolist()
        return [
            _QGramFilter(
                self.points,
                self.offsets,
                np.flatnonzero(self.grams == q),
                self.allowed,
                q,
            )
            for q in q_sizes
        ]

    def passing(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the candidate spans from ``_QGramFilter.passing`` for all items that have a prefilter."""
        return np.vstack(
            [
                np.zeros((0, 3), np.int64),
                *(prefilter.passing(codepoints) for prefilter in self.screens),
            ]
        )

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, item id, edit distance)`` for each item found in a text."""
        codepoints, offsets = arrays.normalize_characters(texts)
        distances = dict.fromkeys(self.phrases.held(codepoints, offsets), 0)

        def verify(spans: Iterable[_Span]) -> None:
            for text, item, start, stop in spans:
                pattern = self._item(item)
                span_text = _text(codepoints[start:stop])
                distance = (
                    0
                    if pattern in span_text
                    else substring_edit_distance(pattern, span_text)
                )
                if distance <= distances.get((text, item), self.allowed[item]):
                    distances[text, item] = distance

        candidates = list(self._suspects(codepoints, offsets))
        verify(span for span in candidates if not self.is_embedded[span[1]])
        for group in self.families:
            if self.screened:
                pending = [span for span in candidates if span[1] in group.places]
            else:
                pending = [
                    (text, item, *offsets[text : text + 2])
                    for text in range(len(texts))
                    for item in group.places
                ]
            if pending:
                verify(
                    self._located(codepoints, offsets, pending, group, group.first_walk)
                )
            if pending := [span for span in pending if distances.get(span[:2]) != 0]:
                verify(
                    self._located(
                        codepoints, offsets, pending, group, group.other_walks
                    )
                )
        return (
            (text, self.item_ids[item], distance)
            for (text, item), distance in distances.items()
        )

    def _item(self, item: int) -> str:
        return self.content[self.offsets[item] + 1 : self.offsets[item + 1] - 1]

    def _suspects(self, codepoints: np.ndarray, offsets: np.ndarray) -> Iterator[_Span]:
        """Yield candidate spans that pass both the q-gram prefilters and the trigram count filter."""
        for item, start, stop in self.passing(codepoints).tolist():
            for text in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            ):
                low = max(start, offsets[text])
                high = min(stop, offsets[text + 1])
                if (
                    _count_missing_trigrams(
                        self._item(item), _text(codepoints[low:high])
                    )
                    <= 3 * self.allowed[item]
                ):
                    yield text, item, low, high

    def _located(
        self,
        codepoints: np.ndarray,
        offsets: np.ndarray,
        candidates: list[_Span],
        group: _WindowGroup,
        walks: _Walks,
    ) -> Iterator[_Span]:
        """Yield likely match spans, based on LSH collisions between candidate windows and item windows."""
        _, items, starts, stops = np.array(candidates).T
        starts, stops = arrays.merge_spans(
            starts, (stops - group.size + _STRIDE).clip(starts + _STRIDE, stops)
        )
        starts = arrays.ranges(starts, stops - starts)
        texts = offsets.searchsorted(starts, "right") - 1
        aligned = (starts - offsets[texts]) % _STRIDE == 0
        starts, texts = starts[aligned], texts[aligned]
        item_pos = np.concatenate([group.places[item] for item in np.unique(items)])
        items = self.offsets.searchsorted(item_pos, "right") - 1

        queries = _encode_windows(codepoints, starts, offsets[texts + 1], group.size)
        shifts_by_pair = {span[:2]: [] for span in candidates}
        for query, hit in walks.meetings(
            queries,
            _encode_windows(self.points, item_pos, item_pos + group.size, group.size),
        ):
            shifts_by_pair.get((texts[query], items[hit]), []).append(
                starts[query] - item_pos[hit]
            )
        for (text, item), shifts in shifts_by_pair.items():
            if shifts:
                padding = 2 * self.allowed[item] + 2 * _STRIDE
                bounds = np.add.outer(
                    self.offsets[item : item + 2] + [-padding, padding], shifts
                )
                spans = arrays.merge_spans(
                    *bounds.clip(offsets[text], offsets[text + 1])
                )
                yield from (
                    (text, item, start, stop)
                    for start, stop in zip(*spans, strict=True)
                )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.15,
    recall: float = 0.97,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """Find benchmark items (``item_id, text``) in documents and return ``doc_id, item_id, distance``.

    Both sides are normalized to lowercase letters and digits, with one space between words. A document
    matches an item if it has a substring within ``max_edit_rate`` edits per character of the whole item.
    Exact matches are always found, and matches at the threshold with probability at least ``recall``.
    The default tolerates a word or two changed in a sentence, or a quote missing a tenth of the item.

    The same rate applies at every length. Items too short to allow any edits must match on word
    boundaries. Items that are null or have no letters or digits are skipped and listed in a warning.
    Null or empty documents never match. Items without an id are reported with a null id. Item text is
    sent to tasks in blocks of ``block_chars`` characters, each requiring one scan of the documents.
    """
    if not 0 <= max_edit_rate <= 0.25 or not 0 < recall < 1:
        raise ValueError(
            "the edit rate must be from 0 to 0.25, and the recall between 0 and 1"
        )
    texts = normalize_documents(documents)
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(string(text), '') AS text", "0 AS whole"
    )
    offsets_df = with_running_aggregates(
        items.distinct(),
        ["whole"],
        ["item_id", "text"],
        {"before": sum_before(F.length("text"))},
    )
    items = store(
        offsets_df.selectExpr("item_id", "text", f"before DIV {block_chars} AS block"),
        "benchmark",
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32())]
    )

    def search_block(block: int) -> DataFrame:
        table = (
            items.filter(F.col("block") == block)
            .toArrow()
            .sort_by([("text", "ascending"), ("item_id", "ascending")])
        )
        ids = table["item_id"].to_pylist()
        item_texts = arrays.decode_strings(table["text"])
        index = BenchmarkIndex(ids, item_texts, max_edit_rate, recall)
        if index.wordless_ids:
            warnings.warn(
                f"benchmark items without a letter or digit are skipped: {index.wordless_ids}",
                stacklevel=2,
            )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_bytes(batches, 2 << 20):
                if batch_matches := list(
                    index.matches(arrays.decode_strings(batch["text"]))
                ):
                    row_indices, item_ids, distances = map(
                        list, zip(*batch_matches, strict=True)
                    )
                    yield pa.record_batch(
                        [batch["doc_id"].take(row_indices), item_ids, distances], schema
                    )

        return store(
            texts.mapInArrow(scan, "doc_id bigint, item_id bigint, distance int"),
            "benchmark-matches",
        )

    blocks = sorted(row.block for row in items.select("block").distinct().collect())
    matches = reduce(
        DataFrame.union,
        map(search_block, blocks),
        documents.sparkSession.createDataFrame(schema.empty_table()),
    )
    return matches.groupBy("doc_id", "item_id").agg(*named(distance="min(distance)"))


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and the number of matched items, ``n_items``.

    ``item_id`` and ``distance`` describe the closest match (lowest id on ties), or are null if there is none.
    Rows with a null ``doc_id`` are dropped, and duplicate ids count once. See ``benchmark_matches``.
    """
    matches_by_doc = benchmark_matches(documents, benchmark, **match_options).groupBy(
        "doc_id"
    )
    summary_df = matches_by_doc.agg(
        *named(n_items="count(*)", closest="min(struct(distance, item_id))")
    )
    doc_ids = documents.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    return doc_ids.join(summary_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.distance",
    )
