import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, TextGenerator, documents
from tests.support import assert_rows_equal, physical_plan
from wardbook.llm import arrays, infilling

TEXTS = st.text("ab \t\r\né語😀", max_size=30)
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}


def reference_infill(
    doc_id, text, unit="line", percent=100, markers=("<P>", "<S>", "<M>")
) -> tuple:
    """Compute the expected fill-in-the-middle result by splitting the text into a list of units."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(marker in text for marker in markers)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, suffix, middle = parts = [
        "".join(units[:low]),
        "".join(units[high:]),
        "".join(units[low:high]),
    ]
    prefix_part, suffix_part, middle_part = (
        marker + part for marker, part in zip(markers, parts, strict=True)
    )
    form, output = (
        ("spm", suffix_part + prefix_part + middle_part)
        if draws[3] % 100 < 50
        else ("psm", prefix_part + suffix_part + middle_part)
    )
    return len(units), form, len(prefix), len(middle), output


def results(infilled_df, markers=infilling.SentinelTokens()):
    restored_text = infilling.restore_text(F.col("output"), F.col("form"), markers)
    return infilled_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored_text
    )


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=5))
def test_fenwick_descent_matches_prefix_sums(block_counts):
    flat_counts = np.array(
        [count for counts in block_counts for count in counts], np.int64
    )
    trees = infilling.FenwickForest(
        np.column_stack([flat_counts, flat_counts + 1]),
        arrays.lengths_to_offsets(list(map(len, block_counts))),
    )
    assert trees.totals().tolist() == [
        [sum(counts), sum(counts) + len(counts)] for counts in block_counts
    ]
    for target in range(max(map(sum, block_counts)) + 2):
        expected = [int((np.cumsum(counts) < target).sum()) for counts in block_counts]
        blocks, prefix_sums = trees.descend(0, np.full(len(block_counts), target))
        assert blocks.tolist() == expected
        assert prefix_sums.tolist() == [
            [sum(counts[:n]), sum(counts[:n]) + n]
            for counts, n in zip(block_counts, expected, strict=True)
        ]


@settings(max_examples=300)
@given(
    st.lists(TEXTS, min_size=1), st.sampled_from(list(UNIT_PATTERNS)), st.integers(1, 9)
)
def test_finds_all_boundaries_when_blocks_split_multibyte_characters(
    texts, unit, block_bytes
):
    index = infilling.UnitIndex(pa.array(["skipped", *texts])[1:], unit, block_bytes)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    assert index.n.tolist() == list(map(len, units_per_text))
    for count in range(index.n.max() + 1):
        prefixes = ["".join(units[:count]) for units in units_per_text]
        byte_offsets, char_offsets = index.boundary(np.minimum(count, index.n))
        assert list(zip(byte_offsets, char_offsets, strict=True)) == [
            (len(prefix.encode()), len(prefix)) for prefix in prefixes
        ]


def test_edge_case_texts_match_reference_and_round_trip(spark):
    generator = TextGenerator(1)
    edge_cases = [
        None,
        "",
        "\n",
        "\n\n\n",
        "a\r\nb\r\n",
        "😀\n語\né",
        "x <M> y\nz",
        "<P\n>",
        "<\nS>\n<S",
        "no line feed",
    ]
    rows = list(enumerate(edge_cases * 8, -20))
    rows += [
        (1 << 62, "\n".join(generator.sentences(30_000))),
        (100, generator.text(200_000)),
        (None, "a\nb"),
        rows[5],
    ]
    infilled_df = infilling.fill_in_middle(documents(spark, rows))
    assert_rows_equal(
        results(infilled_df),
        [
            (doc_id, *reference_infill(doc_id, text), text or "")
            for doc_id, text in rows
        ],
    )
    assert infilled_df.columns[:-5] == [
        "doc_id",
        "text",
        *(name for name in CONFLICTING_COLUMN_NAMES if name != "form"),
    ]
    assert "Exchange" not in physical_plan(infilled_df)


@pytest.mark.parametrize("unit", ["word", "character"])
def test_supports_custom_units_rates_and_sentinel_tokens(spark, unit):
    generator = TextGenerator(2)
    sentinels = ("<|pre|>", "<|suf|>", "<|mid|>")
    rows = [
        (doc_id, " <P>\n".join(generator.sentences(doc_id % 7)))
        for doc_id in range(150)
    ]
    markers = infilling.SentinelTokens(*sentinels)
    infilled_df = infilling.fill_in_middle(
        documents(spark, rows), percent=60, unit=unit, markers=markers, block_bytes=16
    )
    assert_rows_equal(
        results(infilled_df, markers),
        [
            (doc_id, *reference_infill(doc_id, text, unit, 60, sentinels), text)
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "names", ["<P>,<P>,<M>", ",<S>,<M>", "|P|,<S>,<M>", "<P>,>S),(M]"]
)
def test_rejects_empty_or_overlapping_sentinel_tokens(names):
    with pytest.raises(ValueError, match="overlap"):
        infilling.SentinelTokens(*names.split(","))


def test_empty_input_returns_no_rows(spark):
    assert infilling.fill_in_middle(documents(spark, [])).collect() == []
