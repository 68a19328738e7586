"""Tokenisation and word-shape features for the PII tagger.

A token is an alphanumeric run or any other single non-whitespace character. Each line is a separate sequence.
"""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np

from wardbook.llm import arrays

NUM_FEATURES = 1 << 20

# Keywords that signal PII, appear within it, or signal a non-PII number. Keywords in a group share one cue ID.
CUE_KEYWORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "name": "name nom nombre signed dear regards",
    "phone": "tel phone telephone mobile cell fax call telefon téléphone teléfono",
    "card": "card visa mastercard amex karte carte tarjeta",
    "secret": "token password passwd secret key apikey bearer",
    "identity": "ssn passport licence insurance dni",
    "account": "iban account konto compte cuenta",
    "street": "street road avenue lane boulevard drive",
    "host": "ip host server",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
    "harmless": "version release isbn doi order invoice page chapter section commit checksum price total model",
}

_BLANK = 0
_MARK = 1
_LOWER = 2
_UPPER = 4
_DIGIT = 8
# Length buckets for non-numeric tokens. Each listed length starts a new bucket.
_LENGTH_CLASS = np.searchsorted([2, 3, 5, 12, 20, 32], np.arange(64), "right")
_CONTEXT_RADIUS = 3
# Each window lists the relative token positions whose shapes are combined into one feature.
_FINE_WINDOWS = [(-2,), (-1,), (0,), (1,), (2,), (-1, 0), (0, 1)]
_COARSE_WINDOWS = [
    (0,),
    (-1, 0, 1),
    (-2, -1, 0),
    (0, 1, 2),
    (-3, -2, -1, 0),
    (0, 1, 2, 3),
]
# Matches a split point in a line, with enough non-whitespace runs on each side to cover every feature window.
_SPLIT_BOUNDARY_PATTERN = re.compile(
    rf"(?<=\s)(?:\S++\s++){{{_CONTEXT_RADIUS}}}(?P<cut>)(?:\S++\s*+){{1,{_CONTEXT_RADIUS}}}"
)


def _char_classes(codes: np.ndarray) -> np.ndarray:
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), np.uint8)
    for code in np.flatnonzero(counts).tolist():
        character = chr(code)
        if unicodedata.category(character)[0] in "LM":
            lookup[code] = _UPPER if character.isupper() else _LOWER
        elif not character.isspace():
            lookup[code] = _DIGIT if character.isdecimal() else _MARK
    return lookup.take(codes)


def _hash_spans(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span, ignoring the case of Latin-1 letters."""
    return arrays.make_span_hasher(codes | 0x20)(starts, stops)


def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all cue keywords and their one-based group IDs."""
    groups = {
        word: group
        for group, words in enumerate(CUE_KEYWORDS.values(), 1)
        for word in words.split()
    }
    codes, offsets = arrays.code_points(list(groups))
    hashes = _hash_spans(codes, offsets[:-1], offsets[1:])
    return (
        np.sort(hashes),
        np.array(list(groups.values()), np.uint32)[np.argsort(hashes)],
    )


_CUE_SPELLINGS, _CUE_GROUPS = _cue_table()


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    hashes = np.zeros(np.broadcast(*parts).shape, np.uint32)
    for part in parts:
        hashes = (hashes ^ hashes >> 15 ^ np.asarray(part, np.uint32)) * np.uint32(
            0x9E3779B1
        ) + np.uint32(1)
    return hashes


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch: each token's ``text`` index and span, line ``offsets``, and the ``features`` matrix."""

    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        codes, text_offsets = arrays.code_points([f"{text}\n" for text in texts])
        classes = _char_classes(codes)
        in_word = classes > _MARK
        is_symbol = classes == _MARK
        starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
        stops = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1
        offsets = np.unique(
            np.searchsorted(starts, np.append(0, np.flatnonzero(codes == ord("\n"))))
        )
        text_idx = arrays.offsets_to_row_indices(np.searchsorted(starts, text_offsets))
        features = _features(codes, classes, starts, stops, offsets)
        return cls(
            text_idx,
            starts - text_offsets[text_idx],
            stops - text_offsets[text_idx],
            offsets,
            features,
        )


class LineChunks:
    """A line split into chunks of about ``chunk_size`` characters, with the same token features as the full line.

    Splits occur only at whitespace, so a chunk is at least as long as its longest non-whitespace run.
    """

    def __init__(self, line: str, chunk_size: int):
        # One (context start, split position, context stop) tuple per boundary, including both ends of the line.
        self._line, self._seams = line, [(0, 0, 0)]
        while boundary := _SPLIT_BOUNDARY_PATTERN.search(
            line, self._seams[-1][1] + chunk_size
        ):
            self._seams.append(
                (boundary.start(), boundary.start("cut"), boundary.end())
            )
        self._seams.append((len(line),) * 3)

    def __len__(self) -> int:
        return len(self._seams) - 1

    def tokens(self, chunk_idx: int) -> Tokens:
        """Return the tokens of one chunk, with spans relative to the full line."""
        (context_start, start, _), (_, stop, context_stop) = self._seams[
            chunk_idx : chunk_idx + 2
        ]
        context = Tokens.of([self._line[context_start:context_stop]])
        chunk = slice(
            *np.searchsorted(
                context.starts, [start - context_start, stop - context_start]
            )
        )
        starts = context.starts[chunk] + context_start
        stops = context.stops[chunk] + context_start
        return Tokens(
            context.text[chunk],
            starts,
            stops,
            np.array([0, len(starts)]),
            context.features[:, chunk],
        )


def _features(
    codes: np.ndarray,
    classes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return hashed feature indices for the shapes of each token, its neighbours and its non-whitespace run.

    A coarse shape encodes the character classes, the symbol or cue group if any, and whether whitespace precedes
    the token. A fine shape adds the length: exact for numbers, bucketed for words.
    """
    first = classes[starts]
    flags = np.bitwise_or.reduceat(classes, starts)
    lengths = (stops - starts).clip(max=63)
    token_hashes = _hash_spans(codes, starts, stops)
    cue_idx = np.searchsorted(_CUE_SPELLINGS, token_hashes).clip(
        max=len(_CUE_SPELLINGS) - 1
    )
    cue_group = _CUE_GROUPS[cue_idx] * (_CUE_SPELLINGS[cue_idx] == token_hashes)
    symbol = codes[starts].clip(max=128) * (first == _MARK)
    follows_space = classes[starts - 1] == _BLANK
    coarse = _combine_hashes(first, flags, cue_group, symbol, follows_space)
    fine = _combine_hashes(
        coarse, np.where(flags == _DIGIT, lengths.clip(max=20), _LENGTH_CLASS[lengths])
    )

    runs = np.flatnonzero(follows_space)
    counts = [
        (symbol == ord("@"), 1),
        (symbol == ord("."), 4),
        (symbol == ord("-"), 4),
        (symbol == ord(":"), 3),
    ]
    counts += [(symbol == ord("/"), 1), (lengths * (flags == _DIGIT), 20)]
    run_shape = _combine_hashes(
        *(
            np.add.reduceat(values, runs, dtype=np.int64).clip(max=cap)
            for values, cap in counts
        )
    )
    run_shape = np.repeat(run_shape, np.diff(runs, append=len(starts)))
    rows = [_combine_hashes(1, run_shape), _combine_hashes(2, run_shape, coarse)]

    # Pad each line with shape 0 so that context windows never reach into another line.
    positions = np.arange(len(starts)) + _CONTEXT_RADIUS * (
        1 + arrays.offsets_to_row_indices(offsets)
    )
    for shapes, windows in ((fine, _FINE_WINDOWS), (coarse, _COARSE_WINDOWS)):
        padded = np.zeros(len(starts) + _CONTEXT_RADIUS * len(offsets), np.uint32)
        padded[positions] = shapes
        shifted = {shift: padded[positions + shift] for shift in set().union(*windows)}
        for window in windows:
            rows.append(
                _combine_hashes(len(rows) + 1, *(shifted[shift] for shift in window))
            )
    return np.array(rows) >> 33 - NUM_FEATURES.bit_length()
