import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import TextGenerator, documents, with_edge_case_rows, split_words
from wardbook.llm import substring_dedup
from wardbook.llm.arrays import Words
from wardbook.llm.suffix_automaton import SuffixAutomaton

PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=25)),
    min_size=1,
    max_size=5,
)


@settings(max_examples=200)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    references, probes
):
    shard = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": " ".join(text)} for doc_id, text in references]
    )
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(shard).to_bytes())
    words = Words.of(pa.array([" ".join(text) for _, text in probes]))
    expected = [
        max(
            length
            for length in range(stop + 1)
            if text[stop - length : stop] in earlier_text
        )
        for doc_id, text in probes
        for earlier_text in [
            "#".join(ref_text for ref_id, ref_text in references if ref_id < doc_id)
        ]
        for stop in range(1, len(text) + 1)
    ]
    assert (
        automaton.matching_statistics(
            words, np.array([doc_id for doc_id, _ in probes])
        ).tolist()
        == expected
    )


def corpus(window: int) -> dict[int, str | None]:
    generator = TextGenerator(window)
    source_words = generator.words(6 * window)
    long_text = generator.text(25_000)
    self_repeated_text = generator.text(2 * window)
    texts = [
        " ".join(source_words),
        None,
        "",
        " \n",
        "\t\n".join(source_words),
        " ".join(source_words).upper(),
        f"{self_repeated_text} {self_repeated_text}",
    ]
    for length in (window - 1, window, window + 1, 2 * window) * 12:
        start = generator.randrange(4 * window)
        texts.append(
            " ".join(
                generator.words(generator.randrange(9))
                + source_words[start : start + length]
                + generator.words(5)
            )
        )
    texts += [generator.reworded(" ".join(source_words), 3) for _ in range(40)]
    texts += [
        " ".join(generator.choices("ab", (20, 1), k=4 * window)) for _ in range(8)
    ]
    texts += [
        long_text,
        generator.reworded(long_text, 200),
        "echo " * 3_000,
        "echo " * 700,
        "echo " * window,
    ]
    return dict(zip(generator.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "window, plan",
    [
        (50, {}),
        (50, {"shard_words": 500, "broadcast_bytes": 0}),
        (7, {"shard_words": 300, "broadcast_bytes": 400_000}),
    ],
    ids=["broadcast", "sent", "both"],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, plan):
    texts = corpus(window)
    seen_ngrams = set()
    expected = {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        expected[doc_id] = (
            len(words),
            len(removed_indices),
            removed_indices,
            deduped_text,
        )

    rows = substring_dedup.remove_repeated_passages(
        documents(spark, with_edge_case_rows(texts)), window, **plan
    ).collect()
    assert len(rows) == len(expected)
    for row in rows:
        removed_indices = {index for span in row.spans for index in range(*span)}
        assert (row.n_words, row.n_removed, removed_indices, row.text) == expected[
            row.doc_id
        ]


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "too short"}], ids=["empty", "no windows"]
)
def test_removes_nothing_when_input_has_no_full_window(spark, texts):
    deduped_df = substring_dedup.remove_repeated_passages(documents(spark, texts))
    assert [row.n_removed for row in deduped_df.collect()] == [0] * len(texts)
