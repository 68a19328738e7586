"""Detect personal data (PII) with four fixed patterns, plus a conditional random field (CRF) for what they miss.

The patterns match well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers. The
CRF labels every token of every line using the surrounding word shapes. It adds local phone numbers,
mistyped card numbers, spelled-out addresses, and any other kinds present in its training data.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import arrays, chains
from wardbook.llm.corpus import with_udf_fields
from wardbook.llm.word_shapes import NUM_FEATURES, LineChunks, Tokens

MAX_KINDS = 30

_PORTION_CHARS = 300_000
_SPANS = "array<struct<kind: string, start: bigint, stop: bigint, learned: boolean>>"
_MAILBOX_CHARACTERS = f"{ascii_letters}{digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, which keeps the search linear on long runs.
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile("[^0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans by scanning back from the domain; matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, (min_start := domain.end())


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _DOTTED_QUAD.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _DIGIT_GROUPS.finditer(text):
        if 16 <= len(number := _NOT_A_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            number
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _DIALLED.finditer(text)
        if 8 <= len(_NOT_A_DIGIT.sub("", match[0])) <= 15
    )


# Each matcher yields leftmost non-overlapping matches. Invalid matches are dropped without retrying a shorter one.
PATTERNS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}

Span = tuple[str, int, int, bool]


def _batch_lines(texts: list[str]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Batch whole lines to bound decoding memory, yielding text indices, start offsets and text segments.

    A line longer than ``_PORTION_CHARS`` gets its own batch.
    """
    batch, remaining = [], _PORTION_CHARS
    for text_index, text in enumerate(texts):
        start = 0
        while start < len(text):
            stop = text.find("\n", start + remaining) + 1 or len(text)
            last_line_start = text.rfind("\n", start, stop - 1) + 1 or start
            if stop - last_line_start > _PORTION_CHARS and (
                batch or last_line_start > start
            ):
                stop, remaining = last_line_start, 0
            batch.append((text_index, start, text[start:stop]))
            start, remaining = stop, remaining - (stop - start)
            if remaining <= 0:
                yield tuple(map(list, zip(*batch, strict=True)))
                batch, remaining = [], _PORTION_CHARS
    if batch:
        yield tuple(map(list, zip(*batch, strict=True)))


def _tagged_tokens(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return a (text index, label, start, stop) row for each token inside a span."""
    indices = np.flatnonzero(labels)
    return np.column_stack(
        [
            tokens.text[indices],
            labels[indices],
            tokens.starts[indices],
            tokens.stops[indices],
        ]
    )


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside any span; kind ``k`` uses ``2k + 1`` (begin) and ``2k + 2`` (inside)."""

    kinds: tuple[str, ...]
    field: chains.ChainModel

    def tagged(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start, stop) for each span predicted by the CRF."""
        for text_indices, offsets, segments in _batch_lines(texts):
            is_one_line = len(segments) == 1 and segments[0].find("\n", 0, -1) < 0
            tagged = (
                self._marked_in_line(segments[0])
                if is_one_line
                else self._marked_in(segments)
            )
            labels = tagged[:, 1]
            is_first = labels % 2 == 1
            is_last = np.roll(labels, -1) != labels + labels % 2
            for (i, label, start), stop in zip(
                tagged[is_first, :3].tolist(), tagged[is_last, 3].tolist()
            ):
                yield text_indices[i], self.kinds[label // 2], offsets[
                    i
                ] + start, offsets[i] + stop

    def _marked_in(self, segments: list[str]) -> np.ndarray:
        tokens = Tokens.of(segments)
        return _tagged_tokens(
            tokens, self.field.decode(tokens.features, tokens.offsets)
        )

    def _marked_in_line(self, line: str) -> np.ndarray:
        """Return the tagged tokens of an arbitrarily long line, decoding one chunk at a time to bound memory."""
        chunks = LineChunks(line, _PORTION_CHARS)
        crf = self.field
        get_tokens = lru_cache(maxsize=1)(chunks.tokens)
        decoded = chains.viterbi_in_parts(
            lambda i: crf.emissions(get_tokens(i).features),
            len(chunks),
            crf.transitions,
        )
        return np.concatenate(
            [_tagged_tokens(get_tokens(i), labels) for i, labels in decoded][::-1]
        )

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's pattern spans, plus any CRF spans not fully contained in a pattern span."""
        detected = [
            [
                (kind, *span, False)
                for kind, matcher in PATTERNS.items()
                for span in matcher(text)
            ]
            for text in texts
        ]
        coverage: dict[int, np.ndarray] = {}
        for i, kind, start, stop in self.tagged(texts):
            if i not in coverage:
                coverage[i] = np.maximum.accumulate(
                    sorted([(0, 0), *(span[1:3] for span in detected[i])])
                ).T.copy()
            if coverage[i][1, coverage[i][0].searchsorted(start, "right") - 1] < stop:
                detected[i].append((kind, start, stop, True))
        kind_order = {
            kind: rank
            for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *self.kinds]))
        }
        return [
            sorted(spans, key=lambda span: (kind_order[span[0]], span))
            for spans in detected
        ]


def train(
    labelled: DataFrame, max_rows: int = 10_000, max_bytes: int = 2_000_000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, a list of ``kind, start, stop`` with character offsets.

    Uses a deterministic sample of at most ``max_rows`` distinct, untruncated rows and ``max_bytes`` of total text. Rows
    and spans containing nulls are dropped, as are empty spans. When spans overlap, the one that starts first
    is used. With no labelled spans, the tagger returns only pattern matches.
    """
    valid_spans = (
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.stop)"
    )
    spans = f"transform({valid_spans}, span -> struct(string(span.kind), bigint(span.start), bigint(span.stop))) AS spans"
    rows = labelled.selectExpr("make_valid_utf8(text) AS text", spans).filter(
        "text IS NOT NULL AND spans IS NOT NULL"
    )
    rows = rows.selectExpr(
        "*", "xxhash64(text, spans) AS draw", "octet_length(text) AS bytes"
    )
    sample_keys = (
        rows.filter(f"bytes <= {max_bytes}")
        .select("draw", "bytes")
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    sample_keys = sample_keys[
        : np.searchsorted(
            np.cumsum([row.bytes for row in sample_keys]), max_bytes, "right"
        )
    ]
    sample_df = rows.filter(
        f"bytes <= {max_bytes} AND draw <= {sample_keys[-1].draw}"
        if sample_keys
        else "false"
    )
    sample = sorted(sample_df.distinct().collect(), key=lambda row: row.draw)
    return fit([row.text for row in sample], [row.spans for row in sample])


def fit(texts: list[str], spans: list[list[tuple[str, int, int]]]) -> Tagger:
    """Fit a tagger on in-memory texts. A token belongs to a span if the two overlap at all."""
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"the spans are of more than {MAX_KINDS} kinds")
    tokens = Tokens.of(texts)
    labels = np.zeros(len(tokens.text), np.intp)
    bounds = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
    for low, high, text_spans in zip(bounds, bounds[1:], spans):
        for kind, start, stop in sorted(text_spans, key=lambda span: span[1:]):
            token_indices = low + np.flatnonzero(
                (tokens.stops[low:high] > start) & (tokens.starts[low:high] < stop)
            )
            if len(token_indices) and not labels[token_indices].any():
                labels[token_indices] = 2 * kinds.index(kind) + 2
                labels[token_indices[0]] -= 1
    # A span that crosses a line break restarts with a begin label on the next line.
    line_starts = tokens.offsets[:-1]
    labels[line_starts] -= (labels[line_starts] > 0) & (labels[line_starts] % 2 == 0)

    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (next_label == prev_label + prev_label % 2)
    )
    return Tagger(
        tuple(kinds),
        chains.fit(
            tokens.features, labels, tokens.offsets, allowed_transitions, NUM_FEATURES
        ),
    )


def masked(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans merge into the first."""
    segments, cursor = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            segments += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, stop)
    return "".join([*segments, text[cursor:]])


def find(rows: DataFrame, tagger: Tagger, redact: bool = False) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, and optionally the ``redacted`` text, without a shuffle.

    A span is ``kind, start, stop, learned``, with zero-based code point offsets and an exclusive stop. ``learned`` is
    false for pattern spans, which are all kept even when two kinds overlap. Spans are sorted by kind (pattern
    kinds first) and then by start. A null or empty text has no spans. Duplicate rows give identical results, and
    existing columns with the same names as the output columns are overwritten.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "learned": pa.bool_(),
        }
    )

    def detect_batch(texts: list[str]) -> pa.StructArray:
        spans = tagger.spans(texts)
        fields = {"spans": pa.array(spans, pa.list_(span_type))}
        if redact:
            fields["redacted"] = pa.array(map(masked, texts, spans), pa.string())
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @F.arrow_udf(f"spans {_SPANS}" + ", redacted string" * redact)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                detect_batch(arrays.decode_strings(texts[row_slice]))
                for row_slice in arrays.slice_by_bytes(texts)
            ]
        )

    return with_udf_fields(rows, detect_pii, "text")


def format_spans(spans: Column) -> Column:
    """Format spans as a ``kind:start:stop,...`` string."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        ),
        ",",
    )
