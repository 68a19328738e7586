import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, TextGenerator, documents
from wardbook.llm import language, queries

# Synthetic languages, derived from the same syllables by character substitution.
TRANSLATION_TABLES = {
    "plain": {},
    "shifted": str.maketrans("aeikt", "eiyct"),
    "greek": str.maketrans("aeioklm", "αειοκλμ"),
}


def labelled(spark, samples: list[tuple[str | None, str | None]]):
    languages = F.lit([lang for lang, _ in samples]).cast("array<string>")
    docs_df = documents(spark, enumerate(text for _, text in samples))
    return docs_df.withColumn("lang", F.get(languages, F.col("doc_id").cast("int")))


def generate_language_samples(
    generator: TextGenerator, samples_per_language: int, num_words: int
) -> list[tuple[str, str]]:
    return [
        (lang, generator.text(num_words).translate(table))
        for lang, table in TRANSLATION_TABLES.items()
        for _ in range(samples_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        labelled(
            spark,
            [
                *generate_language_samples(TextGenerator(9), 40, 120),
                (None, "xyz"),
                ("plain", None),
                ("plain", ""),
            ],
        )
    )


def test_identifies_unseen_texts_of_any_length(spark, model):
    generator = TextGenerator(10)
    # The text starts in a language other than its dominant one.
    mixed_sample = (
        "greek",
        f"{generator.text(2_000)} {generator.text(80_000).translate(TRANSLATION_TABLES['greek'])}",
    )
    rows = language.identify(
        labelled(
            spark,
            [*generate_language_samples(generator, 20, 12), mixed_sample, mixed_sample],
        ),
        model,
    ).collect()
    assert len(rows) == 62 and all(
        row.lang_pred == row.lang and 1 / 3 < row.score <= 1 for row in rows
    )
    assert (
        set(rows[0].asDict()) == {"doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES}
        and rows[0]["a.b"] == "other"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = language.identify(
        documents(spark, [(1, None), (1, ""), (None, "12 + 3 = 15 …"), (2, "́")]), model
    )
    assert [(row.lang_pred, row.score) for row in result_df.collect()] == [
        ("und", 0.0)
    ] * 4


def test_model_weights_are_sparse(model):
    seen_features = model.idf < model.idf.max()
    assert (
        model.languages == sorted(TRANSLATION_TABLES)
        and 0 < (model.weights[:, seen_features] != 0).mean() < 0.6
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.train(labelled(spark, []))
    assert (
        language.identify(documents(spark, {1: "word"}), empty_model).first().lang_pred
        == "und"
    )
    assert language.identify(documents(spark, []), model).isEmpty()


def test_document_frequencies_count_each_document_once(spark):
    idf = language.inverse_document_frequencies(
        documents(spark, {1: "a " * 200_000 + "z", 2: "a", 3: None})
    )
    assert np.unique(np.round(4 / np.exp(idf - 1) - 1)).tolist() == [0, 1, 2, 3]


def test_vectors_match_reference_tf_idf(spark):
    texts = ["Abab ab!", "ba", "C, ab"]
    padded = [" abab ab ", " ba ", " c ab "]
    ngram_counts = [
        Counter(
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        )
        for text in padded
    ]
    docs_df = documents(spark, enumerate(texts))
    _, values, offsets = language._tf_idf(
        texts, language.inverse_document_frequencies(docs_df)
    )
    for doc_counts, actual in zip(
        ngram_counts, np.split(values, offsets[1:-1]), strict=True
    ):
        idf = {
            ngram: 1
            + math.log(4 / (1 + sum(ngram in counts for counts in ngram_counts)))
            for ngram in doc_counts
        }
        expected = np.array(
            [(1 + math.log(count)) * idf[ngram] for ngram, count in doc_counts.items()]
        )
        assert np.sort(actual) == pytest.approx(
            np.sort(expected) / np.linalg.norm(expected), rel=1e-5
        )


def test_weights_match_reference_ftrl_updates():
    # These examples fit in a single batch, so each epoch performs one update.
    texts = ["ab ab", "ba", "cc a", "c"] * 8
    labels = np.array([0, 1, 2, 2] * 8)
    optimiser = language.Ftrl(l1=0.8, epochs=6)
    idf = np.ones(language._NUM_FEATURES, np.float32)
    feature_ids, values, offsets = language._tf_idf(texts, idf)
    active_features, column_indices = np.unique(feature_ids, return_inverse=True)
    vectors = np.zeros((len(texts), len(active_features)))
    vectors[np.repeat(range(len(texts)), np.diff(offsets)), column_indices] = values

    # Each update minimises the cumulative linearised loss, the L1/L2 penalties, and a proximal term per earlier step.
    weights = np.zeros((3, len(active_features)))
    gradients = []
    proximal_terms = []
    inverse_rates = [0]
    for _ in range(optimiser.epochs):
        exp_logits = np.exp(weights @ vectors.T)
        gradients.append(
            (exp_logits / exp_logits.sum(axis=0) - np.eye(3)[:, labels]) @ vectors
        )
        inverse_rates.append(
            np.sqrt(sum(gradient**2 for gradient in gradients)) / optimiser.alpha
        )
        proximal_terms.append((inverse_rates[-1] - inverse_rates[-2]) * weights)
        slope = sum(gradients) - sum(proximal_terms)
        curvature = inverse_rates[-1] + optimiser.beta / optimiser.alpha + optimiser.l2
        weights = (slope.clip(-optimiser.l1, optimiser.l1) - slope) / curvature
    assert (weights == 0).any() and optimiser.fit(texts, labels, 3, idf)[
        :, active_features
    ] == pytest.approx(weights, abs=1e-4)


def test_breaks_ties_alphabetically_by_language(spark, model):
    zero_weight_model = language.LanguageModel(
        model.languages, model.idf, 0 * model.weights
    )
    prediction = language.identify(
        documents(spark, {1: "word"}), zero_weight_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("greek", pytest.approx(1 / 3))


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (3, 20_000))
    labels = (logits / 3 + rng.gumbel(size=logits.shape)).argmax(axis=0)
    assert language.fit_temperature(logits, labels) == pytest.approx(3, rel=0.06)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, confidence = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy >= 0.98 and abs(accuracy - confidence) < 0.03
