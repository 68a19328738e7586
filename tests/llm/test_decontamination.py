import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import TextGenerator, documents, with_edge_case_rows
from tests.support import assert_rows_equal
from wardbook.llm import arrays, decontamination


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=20))
def test_substring_edit_distance_matches_dynamic_programming_reference(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert decontamination.substring_edit_distance(item, text) == min(row)


def test_fuzzy_matching_meets_target_recall_and_respects_edit_threshold():
    generator = TextGenerator(6)
    items = [generator.text(num_words) for num_words in (*range(8, 80, 4), 150, 400)]
    index = decontamination.BenchmarkIndex(
        list(range(len(items))), items, 0.05, recall=0.97
    )

    def get_match_flags(edit_rate: float) -> list[bool]:
        passages = [
            generator.misspelled(item, int(edit_rate * len(item)))
            for item in items * 15
        ]
        texts = [
            generator.text(generator.randrange(20))
            + passage
            + generator.text(generator.randrange(20))
            for passage in passages
        ]
        matches = {(text_idx, item_id) for text_idx, item_id, _ in index.matches(texts)}
        assert all(item_id == text_idx % len(items) for text_idx, item_id in matches)
        within_threshold = [
            text_idx
            for text_idx, (item, text) in enumerate(zip(items * 15, texts, strict=True))
            if decontamination.substring_edit_distance(item, " ".join(text.split()))
            <= 0.05 * len(item)
        ]
        assert {text_idx for text_idx, _ in matches} <= set(within_threshold)
        return [
            (text_idx, text_idx % len(items)) in matches
            for text_idx in within_threshold
        ]

    exact = get_match_flags(0)
    at_threshold = get_match_flags(0.05)
    above_threshold = get_match_flags(0.1)
    assert len(exact) == 300 and all(exact)
    assert len(at_threshold) > 250 and sum(at_threshold) >= 0.97 * len(at_threshold)
    assert len(above_threshold) < 10


@pytest.mark.parametrize("edit_rate", [0, 0.05, 0.15])
def test_prefilter_keeps_every_match_within_edit_threshold(monkeypatch, edit_rate):
    monkeypatch.setattr(decontamination, "_SCREENED_AT_ONCE", 1)
    generator = TextGenerator(9)
    items = [generator.text(num_words) for num_words in range(8, 60, 3)]
    index = decontamination.BenchmarkIndex(
        list(range(len(items))), items, edit_rate, recall=0.97
    )
    # Inject synthetic typos.
    passages = [
        generator.misspelled(item, int(edit_rate * len(item))) for item in items * 20
    ]
    texts = [
        generator.text(generator.randrange(3))
        + passage
        + generator.text(generator.randrange(3))
        for passage in passages
    ]
    code_points, offsets = arrays.normalize_characters(texts)
    spans = index.passing(code_points)
    for text_idx, item in enumerate(items * 20):
        item_spans = spans[spans[:, 0] == text_idx % len(items), 1:].clip(
            *offsets[text_idx : text_idx + 2]
        )
        candidates = [
            "".join(map(chr, code_points[start:stop]))
            for start, stop in item_spans
            if start < stop
        ]
        distance = decontamination.substring_edit_distance(
            item, " ".join(texts[text_idx].split())
        )
        if distance <= edit_rate * len(item):
            assert (
                min(
                    decontamination.substring_edit_distance(item, candidate)
                    for candidate in candidates
                )
                <= distance
            )
    assert sum(
        item_id == i % len(items) for i, item_id, _ in index.matches(texts)
    ) >= 0.97 * len(texts)


def test_matches_reworded_and_truncated_items_by_default(spark):
    generator = TextGenerator(10)
    items, texts = [generator.text(num_words) for num_words in range(30, 60, 3)], []
    # Apply synthetic word substitutions and truncations.
    for item in items:
        words, tenth = item.split(), len(item) // 10
        for position in generator.sample(range(len(words)), 2):
            words[position] = "xyzzyqw"
            texts.append(f"{generator.text(9)} {' '.join(words)} {generator.text(9)}")
        texts += [
            item[tenth:],
            f"{generator.text(9)} {item[:-tenth]}",
            item[: 5 * tenth],
        ]
    matches_df = decontamination.benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"),
        [(n, n // 5) for n in range(len(texts)) if n % 5 < 4],
    )


@pytest.mark.parametrize(
    "block_chars", [1_000_000, 200], ids=["one block", "several blocks"]
)
def test_reports_contamination_status_for_every_document(spark, block_chars):
    generator = TextGenerator(7)
    first = generator.text(30)
    second = generator.text(45)
    null_id_item = generator.text(20)
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E40)))
    items = [
        (1, first),
        (None, null_id_item),
        *enumerate([first, second, second, None, "", "ba", cjk_item], 1),
    ]
    texts = {
        10: first,
        11: f"{generator.text(40_000)} {first.upper().replace(' ', ',\n ')}!",
        12: f"{generator.text(9)} {second[:50]}x{second[50:]} {first}",
        13: f"{second[:50]}x{second[50:]}",
        14: f"ba {first[:70]} {generator.text(30)}",
        15: None,
        16: "",
        17: null_id_item,
        18: f"語語語{cjk_item}語",
    }
    corpus = documents(spark, with_edge_case_rows(texts))
    result_df = decontamination.detect_contamination(
        corpus, benchmark(spark, items), block_chars=block_chars
    )
    assert [
        doc_id for doc_id, text in texts.items() if "ba" in (text or "").split()
    ] == [11, 14]
    contaminated = [
        (10, 1, 1, 0),
        (11, 2, 1, 0),
        (12, 3, 1, 0),
        (13, 2, 2, 1),
        (14, 1, 6, 0),
        (17, 1, None, 0),
        (18, 1, 7, 0),
    ]
    clean = [(doc_id, False, 0, None, None) for doc_id in (15, 16)]
    assert_rows_equal(
        result_df, [(doc_id, True, *rest) for doc_id, *rest in contaminated] + clean
    )


def test_short_items_use_same_edit_rate_and_items_without_words_warn(spark):
    # The questions and documents are synthetic.
    items = {
        1: "Who rules Tupan?",
        2: "图潘的首都是哪里？",
        3: "who rules tupan",
        4: "?!",
        5: None,
    }
    items |= {6: "Where do Tupan owls fly", 7: "Quiz"}
    texts = {
        10: "Who rules Tupan?",
        11: "Quiz: WHO rules\nTupan, and who rules Tupan now?",
        12: "who rulez tupan",
        13: "quizzical: why ruled tupon",
        14: "who rules",
        15: "tupan",
        16: "请问图潘的首都是哪里呢",
        17: "so where do tupan owlz fly",
    }
    with pytest.warns(UserWarning, match=r"skipped: \[5, 4\]"):
        matches_df = decontamination.benchmark_matches(
            documents(spark, texts), benchmark(spark, items)
        )
    exact_matches = [
        (10, 1, 0),
        (10, 3, 0),
        (11, 1, 0),
        (11, 3, 0),
        (11, 7, 0),
        (16, 2, 0),
    ]
    assert_rows_equal(matches_df, [*exact_matches, (12, 1, 1), (12, 3, 1), (17, 6, 1)])


def test_matches_single_typo_at_every_length_that_allows_one_edit():
    letters = TextGenerator(11).text(40).replace(" ", "")
    for length in range(7, 41):
        index = decontamination.BenchmarkIndex(
            [5], [letters[:length]], 0.15, recall=0.97
        )
        assert list(index.matches([f"so {letters[:3]}x{letters[4:length]} it is"])) == [
            (0, 5, 1)
        ], length


@pytest.mark.parametrize("screened", [True, False], ids=["screened", "embedding alone"])
def test_matches_agree_with_brute_force_at_target_recall(screened):
    generator = TextGenerator(12)
    items = [
        generator.text(num_words) for num_words in (2, 3, 4, 6, 9, 14, 20, 28, 40, 55)
    ]
    passages = [
        generator.misspelled(item, int(rate * len(item)))
        for item in items
        for rate in (0, 0.1, 0.15, 0.15, 0.3)
    ]
    texts = [
        " ".join(f"{generator.text(15)} {passage} {generator.text(15)}".split())
        for passage in passages
    ]
    distances = {
        (text_idx, item_id): decontamination.substring_edit_distance(
            items[item_id], texts[text_idx]
        )
        for text_idx in range(len(texts))
        for item_id in range(len(items))
    }
    expected = {
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= 0.15 * len(items[pair[1]])
    }
    actual = set(
        decontamination.BenchmarkIndex(
            list(range(len(items))), items, 0.15, 0.97, screened
        ).matches(texts)
    )
    assert (
        len(expected) >= 40
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_exact_match_is_missed_with_zero_embedding_repetitions(monkeypatch):
    item = TextGenerator(13).text(30)
    monkeypatch.setattr(decontamination, "_repetitions_for", lambda *_: 0)
    assert not list(
        decontamination.BenchmarkIndex([1], [item], 0.15, recall=0.97).matches([item])
    )


def test_empty_inputs_return_no_matches(spark):
    text = TextGenerator(8).text(30)
    assert decontamination.detect_contamination(
        documents(spark, []), benchmark(spark, {1: text})
    ).isEmpty()
    result_df = decontamination.detect_contamination(
        documents(spark, {1: text}), benchmark(spark, [])
    )
    assert_rows_equal(result_df, [(1, False, 0, None, None)])
