import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import TextGenerator, documents
from tests.support import collect_rows
from wardbook.llm import corpus, queries, toxicity

# A synthetic toxic word stem; the tests append suffixes to it.
TOXIC_WORD = "zwixq"


def make_training_examples(spark, count: int = 200):
    """Return documents and document-level labels. Every fourth document contains one toxic sentence."""
    generator, texts = TextGenerator(11), {}
    for doc_id in range(count):
        sentences = generator.sentences(generator.randint(2, 12))
        if doc_id % 4 == 0:
            sentences.insert(
                generator.randrange(3),
                f"{generator.text(3)} {TOXIC_WORD}{generator.text(1)} {generator.text(2)}!",
            )
        texts[doc_id] = " ".join(sentences)
    label_expr = "if(id = 1, NULL, int(id % 4 = 0)) AS toxic"
    labels = spark.range(-3, count + 3).selectExpr(
        "id AS doc_id", label_expr, "0 AS text"
    )
    return documents(spark, texts | {-1: None, -2: ""}), labels.union(labels)


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(*make_training_examples(spark))


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = " ".join(TextGenerator(12).sentences(8_000))
    toxic_sentence = f"Ba {TOXIC_WORD.upper()}yy do."
    scored_df = toxicity.score(
        documents(
            spark, {1: clean_text, 2: f"😀 {clean_text}\n{toxic_sentence} Fine."}
        ),
        model,
    ).orderBy("doc_id")
    clean_row, toxic_row = scored_df.collect()
    assert clean_row.score < 0.5 and not clean_row.offences
    assert toxic_row.score > 0.5 and [
        toxic_row.text[span.start : span.stop] for span in toxic_row.offences
    ] == [toxic_sentence]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = toxicity.ToxicityModel(model.features, 0.3 * model.weights, leak=-50.0)
    texts = {
        1: f"{TOXIC_WORD}.",
        2: f"{TOXIC_WORD}. {TOXIC_WORD}\n{TOXIC_WORD}? Ba ...",
        3: f"{TOXIC_WORD} v1.2",
        4: "Ba. Do.",
    }
    single_score, *other_scores = (
        row.score
        for row in toxicity.score(documents(spark, texts), weak_model)
        .orderBy("doc_id")
        .collect()
    )
    assert 0.001 < single_score < 0.999 and other_scores == pytest.approx(
        [1 - (1 - single_score) ** 3, single_score, 0]
    )


def test_word_sharing_only_a_prefix_with_toxic_word_is_not_toxic(model):
    prefix_result, empty_result = model.judge(
        pa.array([f"{TOXIC_WORD[:-1]}a. " * 1_000, ""]), 0.5
    ).to_pylist()
    assert prefix_result == empty_result


def test_likelihood_gradient_matches_finite_differences():
    # Three documents, each given as one list of feature indices per sentence.
    bags = [[[0, 1], [], [2]], [[1, 1]], [[2], [0]]]
    labels = np.array([True, False, True])
    sentences = [sentence for bag in bags for sentence in bag]
    occurrences = np.array(
        [(i, feature) for i, features in enumerate(sentences) for feature in features]
    ).T

    def loss(params: np.ndarray) -> float:
        def clean_prob(logit: float) -> float:
            return 1 / (1 + math.exp(logit))

        bag_probs = [
            math.prod(
                clean_prob(params[features].sum() - 10) / clean_prob(-10)
                for features in bag
            )
            for bag in bags
        ]
        return -sum(
            math.log(abs(label - clean_prob(params[-1]) * prob))
            for label, prob in zip(labels, bag_probs)
        )

    params = np.array([6.0, 4.5, 9.0, -3.0])
    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(4)
    ]
    actual = toxicity.likelihood_gradient(
        params, *occurrences, np.array([0, 0, 0, 1, 2, 2]), labels
    )
    assert actual == pytest.approx(numerical_gradient, abs=1e-6)


def test_length_alone_does_not_make_clean_text_toxic(spark, data_root):
    docs_df, labels_df = (
        queries.read(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    trained_model = toxicity.train(docs_df, labels_df)
    toxic_row = (
        toxicity.score(
            docs_df.join(labels_df, "doc_id").filter("toxic = 1"), trained_model
        )
        .filter("size(offences) > 0")
        .first()
    )
    toxic_sentence = toxic_row.text[
        toxic_row.offences[0].start : toxic_row.offences[0].stop
    ]
    long_text = "Fine day. " * 100_000 + " ".join(
        f"Path {number} was worth the walk." for number in range(100_000)
    )
    clean_result, toxic_result = trained_model.judge(
        pa.array([long_text, f"{long_text}\n{toxic_sentence}\nFine day."]), 0.5
    ).to_pylist()
    assert clean_result["score"] < 0.5 < toxic_result["score"]
    assert [
        (span["start"], span["stop"] - len(toxic_sentence))
        for span in toxic_result["offences"]
    ] == [(len(long_text) + 1,) * 2]


def test_edge_case_rows_get_minimum_score_and_pass_filter_unchanged(spark, model):
    df = documents(spark, [(1, None), (1, None), (None, ""), (2, "?!")])
    (min_score,) = {row.score for row in toxicity.score(df, model).collect()}
    assert 0 <= min_score < 0.05
    filtered_df = toxicity.drop_toxic_rows(
        df.union(documents(spark, {3: TOXIC_WORD})), model
    )
    assert filtered_df.columns == df.columns and collect_rows(
        filtered_df
    ) == collect_rows(df)
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_model_trained_without_examples_flags_nothing(spark):
    empty_model = toxicity.train(*make_training_examples(spark, count=0))
    assert (
        toxicity.score(documents(spark, {1: f"{TOXIC_WORD}. " * 50_000}), empty_model)
        .first()
        .score
        < 0.01
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df, labels_df = make_training_examples(spark)
    sample = corpus.sample_training_data(
        docs_df,
        labels_df.selectExpr("doc_id", "toxic AS label"),
        max_rows=40,
        max_bytes=6_000,
    )
    assert set(sample["label"].to_pylist()) == {0, 1} and len(sample) <= 40
    assert (
        5_000 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 6_000
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.document_toxicity(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    counts = predictions_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts.first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
