import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import TextGenerator, documents, with_edge_case_rows
from tests.support import assert_rows_equal
from wardbook.llm import exact_dedup


def corpus() -> dict[int, str | None]:
    generator = TextGenerator(1)
    long = " ".join(generator.sentences(8_000))
    short = generator.text(30)
    cjk_text = "語" * 40_000
    texts = [
        short,
        long,
        long + " ",
        long[:-1],
        long,
        short.upper(),
        f" {short}",
        None,
        "",
        " ",
        cjk_text,
        cjk_text,
    ]
    return dict(enumerate([*texts, cjk_text[1:], "a b", "b a", *[short] * 20], -3))


@pytest.mark.parametrize(
    "chunking",
    [{}, {"mean_bytes": 200, "max_bytes": 100, "digest_bits": 1}],
    ids=["usual", "colliding"],
)
def test_only_identical_texts_are_grouped(spark, small_hot_keys, chunking):
    texts = {doc_id: text or "" for doc_id, text in corpus().items()}
    expected = []
    for doc_id, text in texts.items():
        duplicate_ids = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(duplicate_ids),
                len(duplicate_ids),
                doc_id == max(duplicate_ids),
                digest,
            )
        )
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(
            documents(spark, with_edge_case_rows(corpus())), **chunking
        ),
        expected,
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = " ".join(TextGenerator(2).sentences(400))
    docs = documents(spark, {1: text, 2: f"new words {text}"}).orderBy("doc_id")
    before, after = (
        row[0]
        for row in docs.select(
            exact_dedup.content_defined_chunks(F.col("text"), 250, 400)
        ).collect()
    )
    assert b"".join(before) == text.encode() and max(map(len, before)) == 400
    assert len(before) > 40 and before[5:] == after[-len(before) + 5 :]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).isEmpty()
