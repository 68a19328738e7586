from collections import Counter
from fractions import Fraction
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.llm.samples import (
    TextGenerator,
    documents,
    brute_force_clusters,
    shingle_set,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, physical_plan
from wardbook.llm import line_dedup, linking
from wardbook.llm.expressions import character_shingles


def corpus() -> dict[int, str | None]:
    generator = TextGenerator(4)
    boilerplate, template, chain_line, long_line = (
        generator.text(12),
        generator.text(50),
        generator.text(40),
        generator.text(12_000),
    )
    lines = [
        long_line,
        generator.misspelled(long_line, 30),
        "",
        "",
        "  ",
        "ok",
        "ok",
        "OK",
        "😀" * 9,
        "😀" * 30,
        *[boilerplate] * 60,
    ]
    lines += [
        generator.misspelled(template, generator.randint(1, 6)) for _ in range(80)
    ]
    lines += [chain_line := generator.misspelled(chain_line, 2) for _ in range(20)]
    for length in range(2, 50):
        line = generator.text(length)
        lines += [line, generator.misspelled(line, generator.randint(1, 3))]
    generator.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + [None, "", "\n\n", boilerplate]
    return dict(zip(generator.sample(range(-99, 99), len(texts)), texts, strict=True))


def test_keeps_first_line_of_each_component(spark, small_hot_keys):
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in corpus().items()
    }
    lines_by_position = {
        (doc_id, line_no): line
        for doc_id, lines in lines_by_doc.items()
        for line_no, line in enumerate(lines)
    }
    components = brute_force_clusters(
        {
            position: shingle_set(line, 8)
            for position, line in lines_by_position.items()
            if split_words(line)
        },
        Fraction(4, 5),
    )
    expected = []
    for doc_id, lines in lines_by_doc.items():
        deduped_lines = [
            line
            for line_no, line in enumerate(lines)
            if components.get((doc_id, line_no)) in (None, (doc_id, line_no))
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(deduped_lines),
                "\n".join(deduped_lines),
            )
        )
    assert_rows_equal(
        line_dedup.remove_repeated_lines(
            documents(spark, with_edge_case_rows(corpus()))
        ),
        expected,
    )


def test_lsh_banding_finds_pairs_at_threshold_without_python_udfs(spark):
    generator, num_pairs = TextGenerator(5), 1_500
    originals = [generator.text(60)[:187] for _ in range(num_pairs)]
    # Two lines that share 144 of their 162 shingles have a Jaccard similarity of exactly 0.8.
    lines_df = documents(
        spark,
        enumerate(line for text in originals for line in (text[:169], text[18:])),
        clashing=False,
    )
    bands_df = line_dedup.minhash_bands(
        lines_df.toDF("id", "text"), 8, line_dedup.required_bands(0.8, 4, 0.99), 4
    )
    buckets = dict(bands_df.collect())
    assert (
        sum(
            bool(set(buckets[2 * i]) & set(buckets[2 * i + 1]))
            for i in range(num_pairs)
        )
        >= 0.98 * num_pairs
    )
    assert "Python" not in physical_plan(bands_df) and "Arrow" not in physical_plan(
        bands_df
    )


def test_identical_shingle_sets_get_same_bands_regardless_of_line_length(spark):
    lines_df = documents(
        spark,
        enumerate("ba do " * repeats for repeats in (5, 400, 30_000)),
        clashing=False,
    )
    buckets = [
        row.buckets
        for row in line_dedup.minhash_bands(
            lines_df.toDF("id", "text"), 8, 10, 4
        ).collect()
    ]
    assert buckets == [buckets[0]] * 3


def test_shingles_handle_multibyte_characters(spark):
    lines = [
        "",
        "a",
        "abcdefgh",
        "abcdefghi",
        "\ufeffabcdefgh",
        "\0" * 9 + "a",
        "ä€😀" * 7,
        "😀😁" * 4 + "x",
    ]
    shingle_count = F.size(F.array_distinct(character_shingles(F.col("text"), 8)))
    expected = [
        (doc_id, max(len(shingle_set(line, 8)), 1)) for doc_id, line in enumerate(lines)
    ]
    assert_rows_equal(
        documents(spark, enumerate(lines)).select("doc_id", shingle_count), expected
    )


def test_pair_verification_is_consistent_for_numeric_and_string_shingles(spark):
    generator = TextGenerator(7)
    lines = [
        generator.text(num_words) + suffix
        for num_words in range(1, 40)
        for suffix in ("", "", "\0\xff", " €", " 😀" * 9)
    ]
    pairs = [
        (line, generator.misspelled(line, edits))
        for line in lines
        for edits in range(3)
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if brute_force_clusters(
            {0: shingle_set(a, 8), 1: shingle_set(b, 8)}, Fraction(4, 5)
        )[1]
        == 0
    ]
    jaccard = line_dedup._LineJaccard(
        lambda text: character_shingles(text, 8), Fraction(4, 5), 8
    )
    assert len(lines) < len(expected) < len(pairs)
    similar_df = jaccard.similar(spark.createDataFrame(pairs, ["a_text", "b_text"]))
    assert_rows_equal(similar_df.select("a_text", "b_text"), expected)


def test_links_similar_lines_that_do_not_match_bucket_template(spark):
    generator = TextGenerator(6)
    template = generator.text(60)
    suffix = generator.text(30)
    unrelated_line = generator.text(40)
    lines = [
        template,
        *(generator.misspelled(template, generator.randint(2, 7)) for _ in range(60)),
    ]
    # Add three pairs: one truncates the template, one extends it, and one is unrelated to it.
    lines += [
        template[:150],
        template[:160],
        template + suffix,
        template + suffix[:-5],
        unrelated_line,
        unrelated_line + "!",
    ]
    components = brute_force_clusters(
        {line_id: shingle_set(line, 8) for line_id, line in enumerate(lines)},
        Fraction(4, 5),
    )
    component_sizes = Counter(components.values())
    lines_df = documents(spark, enumerate(lines), clashing=False).toDF("id", "text")
    jaccard = linking.Jaccard(lambda text: character_shingles(text, 8), Fraction(4, 5))
    result_df = linking.similar_components(
        lines_df.selectExpr("0L AS bucket", "id"), lines_df, jaccard, small_bucket=32
    )
    assert_rows_equal(
        result_df, [pair for pair in components.items() if component_sizes[pair[1]] > 1]
    )


def test_large_bucket_join_is_bounded_with_incomplete_template_and_shared_passages(
    spark,
):
    generator = TextGenerator(8)
    passage = generator.text(200)[:400]
    # The first line becomes the template and lacks a suffix shared by all other lines, which match only in pairs.
    lines = [passage[:340]]
    for _ in range(25):
        prefix = generator.text(80)[:120]
        lines += [prefix + passage, "#" + prefix + passage]
    components = brute_force_clusters(
        {line_id: shingle_set(line, 8) for line_id, line in enumerate(lines)},
        Fraction(4, 5),
    )
    lines_df = documents(spark, enumerate(lines), clashing=False).toDF("id", "text")
    jaccard = linking.Jaccard(lambda text: character_shingles(text, 8), Fraction(4, 5))
    with patch.object(linking, "lookup_join", wraps=linking.lookup_join) as join_spy:
        result_df = linking.similar_components(
            lines_df.selectExpr("0L AS bucket", "id"),
            lines_df,
            jaccard,
            small_bucket=32,
        )
    assert_rows_equal(
        result_df, [pair for pair in components.items() if pair != (0, 0)]
    )
    ((entries_df, tokens_df),) = [
        call.args[:2] for call in join_spy.call_args_list if call.args[2] == ["token"]
    ]
    assert (
        entries_df.groupBy("token").count().filter(f"2 * count > {len(lines)}").count()
        == 1
    )
    assert entries_df.join(tokens_df, "token").count() < 15 * len(lines)


def test_compares_each_line_with_small_bucket_representative_once(spark):
    passage = TextGenerator(9).text(4_000)[:12_000]
    # These lines are too long for sketches to distinguish. The first is the representative; only the last two match.
    lines = [passage[:6_000], passage[6_000:], passage[6_010:]]
    lines_df = documents(spark, enumerate(lines), clashing=False).toDF("id", "text")
    jaccard = linking.Jaccard(lambda text: character_shingles(text, 8), Fraction(4, 5))
    with patch.object(linking, "_verified", wraps=linking._verified) as verify_spy:
        result_df = linking.similar_components(
            lines_df.selectExpr("0L AS bucket", "id"),
            lines_df,
            jaccard,
            small_bucket=32,
        )
    assert_rows_equal(result_df, [(1, 1), (2, 1)])
    compared_pairs = [
        sorted((pair.a, pair.b))
        for call in verify_spy.call_args_list
        for pair in call.args[0].collect()
    ]
    assert sorted(compared_pairs) == [[0, 1], [0, 2], [1, 2]]


def test_batched_bucket_sizes_count_all_shared_buckets_including_hot_keys(
    spark, small_hot_keys
):
    bucket_sizes = {bucket: 1 + bucket % 3 for bucket in range(-200, 200)} | {
        7: 500,
        -(2**63): 2,
        2**63 - 1: 2,
    }
    buckets_df = spark.createDataFrame(
        list(enumerate(Counter(bucket_sizes).elements())), "id long, bucket long"
    )
    with patch.object(linking, "_KEYS_PER_BUNDLE", 5):
        assert_rows_equal(
            linking._bucket_sizes_batched(buckets_df),
            [pair for pair in bucket_sizes.items() if pair[1] > 1],
        )


def test_keeps_first_exact_duplicate_without_sorting_for_extreme_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    docs_df = documents(
        spark,
        [
            (max_id, "a\nb\nc\nd\nd"),
            (max_id - 1, "b\nb\nb\nc"),
            (-1, "a\nb"),
            (min_id, "\na\na"),
        ],
    )
    with patch.object(line_dedup, "store", wraps=line_dedup.store) as store_spy:
        deduped_df = line_dedup.remove_repeated_lines(docs_df)
    assert_rows_equal(
        deduped_df,
        [
            (max_id, 5, 4, "d"),
            (max_id - 1, 4, 3, "c"),
            (-1, 2, 1, "b"),
            (min_id, 3, 1, "\na"),
        ],
    )
    (lines_df,) = [
        call.args[0] for call in store_spy.call_args_list if call.args[1] == "lines"
    ]
    assert "Sort" not in physical_plan(lines_df)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [])).isEmpty()
