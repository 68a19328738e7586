from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.samples import (
    TextGenerator,
    documents,
    brute_force_clusters,
    shingle_set,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal
from wardbook.llm import jaccard_join, linking
from wardbook.llm.expressions import word_shingles


def corpus() -> dict[int, str | None]:
    """Build near-duplicate groups of varying size that straddle the threshold, a transitive chain, and boilerplate."""
    generator = TextGenerator(3)
    texts = [
        generator.text(40),
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE",
        "Ärger",
        "ärger",
        "one two",
        "one  two\r\n",
    ]
    for length in (*range(3, 60, 2), 80, 120, 170, 260):
        original = generator.text(length)
        texts += [
            generator.reworded(original, generator.randint(0, 1 + length // 35))
            for _ in range(4)
        ]
        texts += [
            f"{original} {generator.text(length // 7 + extra)}" for extra in range(3)
        ]
    template, chain_text, footer, long_text = (
        generator.text(130),
        generator.text(70),
        generator.text(45),
        generator.text(20_000),
    )
    texts += [generator.reworded(template, generator.randint(1, 5)) for _ in range(70)]
    texts += [chain_text := generator.reworded(chain_text, 1) for _ in range(25)]
    texts += [f"{generator.text(generator.randint(1, 25))} {footer}" for _ in range(40)]
    texts += [
        long_text,
        generator.reworded(long_text, 150),
        "echo " * 500,
        "echo " * 9,
        *[footer] * 30,
    ]
    return dict(zip(generator.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (5, "0.8"), (2, "0.5")])
def test_components_match_brute_force(spark, width, threshold):
    shingles = {
        doc_id: shingle_set(split_words((text or "").encode().lower().decode()), width)
        for doc_id, text in corpus().items()
    }
    components = brute_force_clusters(shingles, Fraction(threshold))
    result_df = jaccard_join.find_near_duplicates(
        documents(spark, with_edge_case_rows(corpus())), width, float(threshold)
    )
    assert_rows_equal(
        result_df,
        [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles],
    )


def test_link_counts_match_brute_force(spark):
    shingles = {
        doc_id: shingle_set(split_words((text or "").encode().lower().decode()), 4)
        for doc_id, text in corpus().items()
    }
    link_counts = Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(17, 20) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
    result_df = jaccard_join.count_links(
        documents(spark, with_edge_case_rows(corpus())), 4, 0.85
    )
    assert_rows_equal(result_df, [(doc_id, link_counts[doc_id]) for doc_id in shingles])


@pytest.mark.parametrize("buckets", [1, 8], ids=["large", "small"])
def test_components_within_each_bucket_match_brute_force(
    spark, small_hot_keys, buckets
):
    texts = {
        doc_id: " ".join(split_words(text))
        for doc_id, text in corpus().items()
        if split_words(text)
    }
    components = {}
    for bucket in range(buckets):
        shingles = {
            doc_id: shingle_set(split_words(text), 4)
            for doc_id, text in texts.items()
            if doc_id % buckets == bucket
        }
        components |= brute_force_clusters(shingles, Fraction(17, 20))
    component_sizes = Counter(components.values())
    texts_df = documents(spark, texts, clashing=False).toDF("id", "text")
    members_df = texts_df.selectExpr(f"pmod(id, {buckets}) AS bucket", "id")
    jaccard = linking.Jaccard(lambda text: word_shingles(text, 4), Fraction(17, 20))
    result_df = linking.similar_components(
        members_df, texts_df, jaccard, small_bucket=64
    )
    assert_rows_equal(
        result_df, [pair for pair in components.items() if component_sizes[pair[1]] > 1]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_near_duplicates(documents(spark, []), threshold=0)
