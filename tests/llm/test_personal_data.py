"""All names, addresses, numbers and keys here are made up for the tests."""

import hashlib
import re
import time
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, TextGenerator, documents
from tests.support import assert_rows_equal, physical_plan
from wardbook.llm import personal_data, queries
from wardbook.llm.personal_data_examples import (
    generate_synthetic_examples,
    starter_table,
)
from wardbook.llm.word_shapes import LineChunks, Tokens

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, stop: int>>"
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.-+ (0é٣",
    "1.",
    "255",
    "256",
    "0007",
    "@b.c",
    "+12345678",
    "4111",
    "1111",
    "4" + "1" * 15,
    "1.2.3.4",
]


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train(starter_table(spark))


@settings(max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_searches_match_reference_regexes(text):
    actual = [
        (kind, *span)
        for kind, find_spans in personal_data.PATTERNS.items()
        for span in find_spans(text)
    ]
    assert actual == reference_matches(text)


def test_long_repetitive_inputs_avoid_quadratic_runtime(tagger):
    start_time = time.process_time()
    tagger.spans(
        [
            "a" * 500_000,
            "7" * 500_000,
            "0" * 9_000 + ".1.2.3",
            "+1" + " " * 500_000,
            "a@" * 20_000,
        ]
    )
    assert time.process_time() - start_time < 20


def test_crf_alone_detects_spans_in_held_out_examples(tagger):
    examples = generate_synthetic_examples(1_500, seed=1)
    expected = {
        (index, *span.values())
        for index, example in enumerate(examples)
        for span in example["spans"]
    }
    predicted = set(tagger.tagged([example["text"] for example in examples]))
    assert len(predicted & expected) >= 0.96 * max(len(expected), len(predicted))


def test_long_text_spans_are_independent_of_chunk_size(tagger, monkeypatch):
    texts = [
        "",
        "\n".join(
            example["text"] for example in generate_synthetic_examples(60, seed=2)
        ),
        "ring 415-555-0132",
    ]
    expected = tagger.spans(texts)
    monkeypatch.setattr(personal_data, "_PORTION_CHARS", 100)
    assert len(expected[1]) > 30 and tagger.spans(texts) == expected


@pytest.mark.parametrize("portion", [1, 37, 500])
def test_long_line_spans_are_independent_of_chunk_boundaries(
    tagger, monkeypatch, portion
):
    line = " ".join(
        example["text"].replace("\n", " ")
        for example in generate_synthetic_examples(60, seed=2)
    )
    texts = [
        "ring 415-555-0132",
        line,
        f"Dear all,\n{line}\n{line}\n",
        " " * 600,
        "a." * 600,
        "\n",
    ]
    expected = tagger.spans(texts)
    monkeypatch.setattr(personal_data, "_PORTION_CHARS", portion)
    assert (
        sum(from_model for *_, from_model in expected[1]) > 15
        and tagger.spans(texts) == expected
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, " ", " ", "\t", "\xa0", "\x1c ", " tel "]),
        min_size=40,
    ),
    st.integers(1, 20),
)
def test_line_chunking_preserves_tokens_and_features(fragments, chunk_chars):
    line = "".join(fragments)
    line_tokens = Tokens.of([line])
    chunks = LineChunks(line, chunk_chars)
    chunk_tokens = [chunks.tokens(index) for index in range(len(chunks))]
    for name in ("starts", "stops", "features"):
        assert np.array_equal(
            np.concatenate([getattr(tokens, name) for tokens in chunk_tokens], axis=-1),
            getattr(line_tokens, name),
        )


def test_peak_memory_does_not_scale_with_line_length(tagger, monkeypatch):
    def measure_peak_memory(line: str) -> int:
        tracemalloc.start()
        try:
            list(tagger.tagged([line]))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(personal_data, "_PORTION_CHARS", 10_000)
    assert measure_peak_memory(
        "a fine day, they said. " * 10_000
    ) < 1.5 * measure_peak_memory("a fine day, they said. " * 2_000)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ring (415) 555-0132 after six.", "Please ring [PHONE] after six."),
        (
            "Write to nobody at example dot org if in doubt.",
            "Write to [EMAIL] if in doubt.",
        ),
        ("The card 4111 1111 1111 1112 was declined.", "The card [CARD] was declined."),
        (
            "We met Dr. Vela Ostrander at 12 Quarry Lane last week.",
            "We met Dr. [NAME] at [ADDRESS] last week.",
        ),
        (
            'export api_key="q8Zt3LmN0vB7xK2pW9sD4fG6hJ1cR5yU"',
            'export api_key="[SECRET]"',
        ),
        ("Her number is 000-12-3456, she said.", "Her number is [IDENTITY], she said."),
        ("Version 3.11.4 came out on 2023-06-07 at 14:30 and costs $1,299.", None),
        ("In 1998, 45% of 1,204,300 people in New South Wales lived at home.", None),
        ("See chapter 12, pages 130-145, or ISBN 978-0-000-00000-2.", None),
    ],
)
def test_redacts_only_personal_data_in_handwritten_examples(tagger, text, expected):
    assert personal_data.masked(text, tagger.spans([text])[0]) == (expected or text)


def test_handles_edge_case_rows_without_shuffle(spark, tagger):
    long_text = TextGenerator(1).text(150_000)
    email = "a.b@example.org"
    overlapping_text = "+1 4111 1111 1111 1111.2.3.4, 10.0.0.1@example.org"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        *[(4, f"😀語 {email}")] * 2,
        (None, f"{long_text} 415-555-0132 ok"),
    ]
    result_df = personal_data.find(documents(spark, rows), tagger, redact=True)
    email_row = (4, [("email", 3, 18, False)], "😀語 [EMAIL]")
    phone_row = (
        None,
        [("phone", len(long_text) + 1, len(long_text) + 13, True)],
        f"{long_text} [PHONE] ok",
    )
    expected = [
        (1, [], ""),
        (2, [], ""),
        (3, [], " \n\t"),
        email_row,
        email_row,
        phone_row,
    ]
    assert_rows_equal(result_df.select("doc_id", "spans", "redacted"), expected)
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", "redacted", *CONFLICTING_COLUMN_NAMES]
    )
    assert "Exchange" not in physical_plan(result_df)
    assert [
        span[:3] for span in tagger.spans([overlapping_text])[0] if not span[3]
    ] == reference_matches(overlapping_text)
    assert personal_data.find(documents(spark, []), tagger).collect() == []


def test_learns_custom_entity_type_despite_edge_case_rows(spark):
    generator = TextGenerator(2)
    rows = [
        (None, []),
        ("no spans", None),
        ("", [("badge", 0, 9)]),
        ("x", [None, (None, 0, 1)]),
    ]
    for number in range(1_000, 1_150):
        prefix = generator.text(generator.randint(1, 5))
        badge_span = ("badge", len(prefix) + 1, len(prefix) + 8)
        rows.append(
            (
                f"{prefix} ZQ/{number} {generator.text(2)} {number}",
                [badge_span, badge_span],
            )
        )
    custom_tagger = personal_data.train(
        spark.createDataFrame(rows * 2, LABELLED_SCHEMA), max_rows=120
    )
    assert custom_tagger.spans(["since 2019 badge XY/7312 opens it"]) == [
        [("badge", 17, 24, True)]
    ]


def test_empty_training_set_yields_only_pattern_matches(spark):
    untrained_tagger = personal_data.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained_tagger.spans(["415-555-0132 or 10.0.0.1", ""]) == [
        [("ip", 16, 24, False)],
        [],
    ]


def test_query_reports_all_pattern_matches_and_no_spans_for_clean_documents(
    spark, data_root
):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(
            spark, str(data_root / "sf0.01")
        ).collect()
    }
    assert len(rows_by_id) == len(docs["doc_id"])
    for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
        row, pattern_spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in reference_matches(text or "")
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in pattern_spans
        ] == pattern_spans
        assert not row.spans or re.search("@|[0-9]{2}", text)
