"""Fill-in-the-middle (FIM; Bavarian et al., 2022): split a text in three and move the middle to the end.

Each split point follows a sampled number of units (lines, words or characters). To locate it, each text is divided
into fixed-size blocks, with their unit and code point counts stored in a Fenwick tree. Binary lifting finds the
block that contains the split point and sums the code points before it, so only that block needs to be scanned.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import arrays
from wardbook.llm.corpus import passthrough_columns, sanitize_text

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_UNITS, _CODE_POINTS = 0, 1
_SPLIT_FIELDS = ("n", "first_byte", "second_byte", "first_char", "second_char")


def _ends_line(content: np.ndarray) -> np.ndarray:
    return content == ord("\n")


def _ends_word(content: np.ndarray) -> np.ndarray:
    is_whitespace = (content == arrays.SPACE) | (content >= ord("\t")) & (
        content <= ord("\r")
    )
    return is_whitespace & ~np.roll(is_whitespace, -1)


def _ends_character(content: np.ndarray) -> np.ndarray:
    """Flag the last byte of each UTF-8 character. Continuation bytes start with the bits 10."""
    return np.roll(content, -1) >> 6 != 0b10


# Maps each unit type to a function that flags the bytes ending a unit. A text's last byte always ends one.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "line": _ends_line,
    "word": _ends_word,
    "character": _ends_character,
}


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that precede the three segments. They must not overlap, or concatenation could create a spurious one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_substring = any(inner in outer for inner, outer in permutations(markers, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(markers, repeat=2)
            for i in range(1, len(a))
        )
        if has_substring or has_overlap:
            raise ValueError(
                f"the markers {markers} overlap, so a text could not always be restored"
            )


class FenwickForest:
    """One Fenwick tree per text over rows of ``counts``, packed into one array to vectorise across texts.

    Text ``t`` spans the blocks ``offsets[t]:offsets[t + 1]``. Its node ``i`` (1-based) stores the sum of the
    ``i & -i`` blocks ending at block ``i``.
    """

    def __init__(self, counts: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        self.origins = offsets[:-1]
        # Row 0 is zero padding, not a tree node.
        self.nodes = np.vstack([np.zeros((1, counts.shape[1]), np.int64), counts])
        self.strides = 1 << np.arange(int(self.sizes.max(initial=0)).bit_length())
        tree_ids = arrays.offsets_to_row_indices(offsets)
        index = np.arange(1, len(counts) + 1) - self.origins[tree_ids]
        for stride in self.strides:
            children = 1 + np.flatnonzero(
                (index & -index == stride) & (index + stride <= self.sizes[tree_ids])
            )
            self.nodes[children + stride] += self.nodes[children]

    def _at(self, index: np.ndarray) -> np.ndarray:
        return self.nodes[
            np.where((index > 0) & (index <= self.sizes), self.origins + index, 0)
        ]

    def totals(self) -> np.ndarray:
        """Return the total counts for each text."""
        sums = np.zeros((len(self.sizes), self.nodes.shape[1]), np.int64)
        index = self.sizes
        while index.any():
            sums = sums + self._at(index)
            index = index & (index - 1)
        return sums

    def descend(self, column: int, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block count and sums of each text's longest prefix whose ``column`` sum is below ``target``."""
        num_blocks = np.zeros_like(self.sizes)
        prefix_sums = np.zeros((len(self.sizes), self.nodes.shape[1]), np.int64)
        for stride in self.strides[::-1]:
            next_sums = prefix_sums + self._at(num_blocks + stride)
            can_advance = (num_blocks + stride <= self.sizes) & (
                next_sums[:, column] < target
            )
            num_blocks[can_advance] += stride
            prefix_sums[can_advance] = next_sums[can_advance]
        return num_blocks, prefix_sums


class UnitIndex:
    """Locate unit boundaries in a batch of texts without enumerating them. ``n`` is the unit count of each text."""

    def __init__(self, texts: pa.Array, unit: str, block_bytes: int):
        content, self.offsets = arrays.utf8_bytes(texts)
        self.block_bytes, lengths = block_bytes, np.diff(self.offsets)
        self.ends = np.stack([UNITS[unit](content), _ends_character(content)])
        self.ends[:, self.offsets[1:][lengths > 0] - 1] = True
        num_blocks = -(-lengths // block_bytes)
        starts = np.repeat(self.offsets[:-1], num_blocks) + block_bytes * arrays.ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        counts = np.column_stack(
            [
                np.add.reduceat(end_mask, starts, dtype=np.uint16)
                for end_mask in self.ends
            ]
        )
        self.trees = FenwickForest(counts, arrays.lengths_to_offsets(num_blocks))
        self.n = self.trees.totals()[:, _UNITS]

    def boundary(self, num_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets after the first ``num_units`` units of each text."""
        num_blocks, prefix_sums = self.trees.descend(_UNITS, num_units)
        positions = np.stack(
            [num_blocks * self.block_bytes, prefix_sums[:, _CODE_POINTS]]
        )
        nonzero_rows = np.flatnonzero(num_units)
        byte_indices = (self.offsets[nonzero_rows] + positions[0, nonzero_rows])[
            :, None
        ] + np.arange(self.block_bytes)
        running_counts = self.ends.take(byte_indices, axis=1, mode="clip").cumsum(
            axis=2, dtype=np.uint16
        )
        last_byte = np.argmax(
            running_counts[_UNITS]
            >= (num_units - prefix_sums[:, _UNITS])[nonzero_rows, None],
            axis=1,
        )
        positions[:, nonzero_rows] += (
            last_byte + 1,
            running_counts[_CODE_POINTS, np.arange(len(nonzero_rows)), last_byte],
        )
        return positions[0], positions[1]


def _cuts(
    texts: pa.Array, random_values: np.ndarray, unit: str, block_bytes: int
) -> pa.StructArray:
    index = UnitIndex(texts, unit, block_bytes)
    start, end = map(index.boundary, np.sort(random_values % (index.n + 1), axis=0))
    return pa.StructArray.from_arrays(
        [index.n, start[0], end[0], start[1], end[1]], _SPLIT_FIELDS
    )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    unit: str = "line",
    markers: SentinelTokens = SentinelTokens(),
    block_bytes: int = 256,
) -> DataFrame:
    """Add ``n, form, prefix_chars, middle_chars, output`` to rows with a ``doc_id`` and a ``text``, without a shuffle.

    ``n`` is the unit count; a line includes its newline, and a word its trailing whitespace. The SHA-256 of
    ``seed:doc_id`` determines the two split points, whether the text is in the ``percent`` sampled for FIM, and
    whether it is suffix-first (``spm``) or prefix-first (``psm``). Equal split points give an empty middle.

    A text stays ``plain``, with null lengths, if it is not sampled, is empty, contains a sentinel token or has no ID.
    Null text is treated as empty. Duplicate rows get identical results. Existing output columns are overwritten.
    """
    if unit not in UNITS or not 0 < block_bytes < 1 << 16:
        raise ValueError(
            f"the unit must be one of {list(UNITS)}, and a block from 1 to 65,535 bytes"
        )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_FIELDS))
    def find_split_points(
        texts: pa.Array, first_random: pa.Array, second_random: pa.Array
    ) -> pa.Array:
        random_values = np.stack(
            [first_random.fill_null(0), second_random.fill_null(0)]
        )
        return pa.concat_arrays(
            [
                _cuts(texts[batch], random_values[:, batch], unit, block_bytes)
                for batch in arrays.slice_by_bytes(texts)
            ]
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    hashed_df = documents.select(
        F.struct("*").alias("row"),
        sanitize_text("text").alias("text"),
        digest.alias("digest"),
    )
    random_values = [
        F.expr(f"bigint(conv(substring(digest, {start}, 8), 16, 10))")
        for start in (1, 9, 17, 25)
    ]
    should_transform = (F.col("text") != "") & (random_values[2] % 100 < percent)
    for marker in astuple(markers):
        should_transform &= ~F.col("text").contains(marker)
    segment_order = F.when(
        random_values[3] % 100 < suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    form = F.when(should_transform, segment_order).otherwise(PLAIN)
    splits_df = hashed_df.select(
        "row",
        "text",
        form.alias("form"),
        find_split_points("text", *random_values[:2]).alias("cut"),
    )
    output_cols = {
        "n": F.col("cut.n"),
        "form": F.col("form"),
        "prefix_chars": F.expr(f"if(form = '{PLAIN}', NULL, cut.first_char)"),
        "middle_chars": F.expr(
            f"if(form = '{PLAIN}', NULL, cut.second_char - cut.first_char)"
        ),
        "output": _format_fim(
            F.col("text"),
            F.col("form"),
            F.col("cut.first_byte"),
            F.col("cut.second_byte"),
            markers,
        ),
    }
    return splits_df.select(
        *passthrough_columns(documents, output_cols, "row"),
        *(expr.alias(name) for name, expr in output_cols.items()),
    )


def _format_fim(
    text: Column,
    form: Column,
    middle_start: Column,
    middle_end: Column,
    markers: SentinelTokens,
) -> Column:
    def format_segment(marker: str, start: Column, end: Column) -> Column:
        return F.concat(
            F.lit(marker),
            F.substring(text.cast("binary"), start + 1, end - start).cast("string"),
        )

    prefix = format_segment(markers.prefix, F.lit(0), middle_start)
    middle = format_segment(markers.middle, middle_start, middle_end)
    suffix = format_segment(markers.suffix, middle_end, F.octet_length(text))
    return (
        F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of ``fill_in_middle``."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.split_part(
            F.split_part(output, F.lit(start_marker), F.lit(2)),
            F.lit(end_marker),
            F.lit(1),
        )

    prefix, suffix, middle = astuple(markers)
    middle_text = F.split_part(output, F.lit(middle), F.lit(2))
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
