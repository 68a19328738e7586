"""Executor-side utilities that represent batches of texts as flat arrays of characters or words.

A batch is an array of values and an array of ``offsets``: text ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

_SLICE_BYTES = 1 << 18
_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Group whole texts into contiguous slices of about ``target_bytes`` to bound memory usage."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(byte_offsets // target_bytes).tolist(), len(texts)]
        )
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting replacement characters for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Texts must not be null."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans and return them sorted. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    breaks = np.flatnonzero(starts[1:] >= max_stops[:-1])
    return np.concatenate([starts[:1], starts[breaks + 1]]), np.concatenate(
        [max_stops[breaks], max_stops[-1:]]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return -np.expm1(-np.logaddexp(0, logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes polynomial hashes of ``start:stop`` spans of ``values`` in O(1) per span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64))
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def fold_case(char_codes: np.ndarray, categories: str = "LMN") -> np.ndarray:
    """Lowercase characters in the given Unicode categories and replace all others with spaces."""
    char_codes = char_codes.astype(np.intp)
    counts = np.bincount(char_codes)
    lookup = np.full(len(counts), SPACE, np.uint32)
    for code in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    return lookup[char_codes]


def normalize_characters(
    texts: list[str], categories: str = "LMN"
) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and offsets, with a single space before, between and after each text's words."""
    char_codes, offsets = code_points([f" {text} " for text in texts])
    char_codes = fold_case(char_codes, categories)
    is_space = char_codes == SPACE
    is_extra_space = np.concatenate([[False], is_space[1:] & is_space[:-1]])[
        : len(char_codes)
    ]
    is_extra_space[offsets[:-1]] = False
    return char_codes[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace."""

    values: pa.DictionaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        non_empty = pc.binary_length(values).to_numpy() > 0
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(
            values.dictionary_encode().filter(non_empty),
            offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary = self.values.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return vocabulary_hashes[self.values.indices.to_numpy()]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into space-separated texts, using ``offsets`` as text boundaries."""
        selected_words = self.values.take(positions).cast(pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), selected_words), " "
        )


def to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list of structs per text."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
