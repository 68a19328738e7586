"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader with L1 and L2 penalties (McMahan et al., "Ad
click prediction: a view from the trenches", 2013). Temperature scaling, fitted on held-out texts,
then converts the margins into calibrated probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import arrays
from wardbook.llm.corpus import sample_training_data, with_udf_fields

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Training texts are split into passages that cycle through these lengths, so the model also learns short texts.
_PASSAGE_CHARS = (800, 30, 200, 60, 400, 15, 100)
_BATCH_ROWS = 32
_CALIBRATE_ONE_IN = 5


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their counts and the offsets. Every text has at least one n-gram."""
    code_points, offsets = arrays.normalize_characters(texts, "LM")
    key_type = np.uint32 if len(texts) < 1 << (32 - _FEATURE_BITS) else np.uint64
    row_prefixes = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))
    keys = []
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        rolling_hash = (rolling_hash[:-1] + code_points[shift:]) * np.uint32(0x9E3779B1)
        rolling_hash ^= rolling_hash >> 15
        keys.append(
            (key_prefixes[shift:] | rolling_hash & (_NUM_FEATURES - 1))[
                key_prefixes[shift:] == key_prefixes[: len(rolling_hash)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts = arrays.run_starts(keys)
    distinct_keys = keys[starts]
    feature_ids = (distinct_keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return (
        feature_ids,
        np.diff(starts, append=len(keys)),
        np.searchsorted(distinct_keys, row_prefixes),
    )


def _tf_idf(
    texts: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse TF-IDF vectors with unit L2 norm, as feature ids, values and offsets."""
    feature_ids, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[feature_ids]
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return feature_ids, values / np.repeat(norms, np.diff(offsets)), offsets


def _margins(
    weights: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute the margins, with one row per language and one column per text."""
    return np.array(
        [np.add.reduceat(row[feature_ids] * values, offsets[:-1]) for row in weights],
        np.float64,
    )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one mostly zero row of ``weights`` per language. Its size is independent of the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        vectors = (
            _tf_idf(arrays.decode_strings(texts[chunk]), self.idf)
            for chunk in arrays.slice_by_bytes(texts)
        )
        return np.hstack([_margins(self.weights, *vector) for vector in vectors])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.array(
            [
                any(map(str.isalpha, text))
                for chunk in arrays.slice_by_bytes(texts)
                for text in arrays.decode_strings(texts[chunk])
            ]
        )
        if self.languages and has_letters.any():
            probabilities = _softmax(
                self.margins(texts)[:, has_letters] / self.temperature
            )
            predictions[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=0)
            ]
            scores[has_letters] = probabilities.max(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram over all full texts. Each task emits one count per n-gram."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in arrays.rebatch_by_bytes(batches):
            np.add.at(
                doc_freqs, _count_ngrams(arrays.decode_strings(batch["text"]))[0], 1
            )
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = df.selectExpr("coalesce(string(text), '') AS text").mapInArrow(
        count_doc_freqs, "gram bigint, texts bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["gram"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with a per-coordinate learning rate of ``alpha / (beta + norm of past gradients)``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2

    def fit(
        self, texts: list[str], labels: np.ndarray, num_classes: int, idf: np.ndarray
    ) -> np.ndarray:
        linear_acc, squared_acc = np.zeros((2, num_classes, _NUM_FEATURES), np.float32)
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), _BATCH_ROWS):
            batch = order[start : start + _BATCH_ROWS]
            feature_ids, values, offsets = _tf_idf(
                [texts[index] for index in batch], idf
            )
            active_ids, local_ids = np.unique(feature_ids, return_inverse=True)
            old_squared_acc = squared_acc[:, active_ids]
            weights = self._weights(linear_acc[:, active_ids], old_squared_acc)
            errors = _softmax(_margins(weights, local_ids, values, offsets))
            errors[labels[batch], np.arange(len(batch))] -= 1
            gradient = np.array(
                [
                    np.bincount(local_ids, np.repeat(row, np.diff(offsets)) * values)
                    for row in errors
                ]
            )
            new_squared_acc = old_squared_acc + gradient**2
            linear_acc[:, active_ids] += (
                gradient
                - (np.sqrt(new_squared_acc) - np.sqrt(old_squared_acc))
                / self.alpha
                * weights
            )
            squared_acc[:, active_ids] = new_squared_acc
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


def train(
    documents: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 3_000_000,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model on the ``doc_id, text, lang`` rows that have a non-null language.

    Document frequencies use all labelled documents. Weights and temperature are fitted on at most ``max_rows``
    full texts totalling at most ``max_bytes``, with both limits split equally across languages.
    With no training examples, the model has no languages.
    """
    labelled = documents.filter("lang IS NOT NULL")
    idf = inverse_document_frequencies(labelled)
    sample = sample_training_data(
        labelled,
        labelled.selectExpr("doc_id", "string(lang) AS label"),
        max_rows,
        max_bytes,
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_ONE_IN - 1 :: _CALIBRATE_ONE_IN]
        ] = True

    texts = sample["text"].combine_chunks()
    passages_by_text = [
        list(_split_passages(text))
        for text in arrays.decode_strings(texts.filter(~is_holdout))
    ]
    passages = [passage for parts in passages_by_text for passage in parts]
    weights = optimiser.fit(
        passages,
        np.repeat(labels[~is_holdout], [len(parts) for parts in passages_by_text]),
        len(languages),
        idf,
    )
    model = LanguageModel(languages.tolist(), idf, weights)
    if not is_holdout.any():
        return model
    temperature = fit_temperature(
        model.margins(texts.filter(is_holdout)), labels[is_holdout]
    )
    return LanguageModel(model.languages, idf, weights, temperature)


def _split_passages(text: str) -> Iterator[str]:
    start, length_index = 0, len(text)
    while start < len(text):
        stop = start + _PASSAGE_CHARS[length_index % len(_PASSAGE_CHARS)]
        yield text[start:stop]
        start, length_index = stop, length_index + 1


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    The labels are smoothed by Laplace's rule of succession, since a perfectly classified sample would
    otherwise drive the temperature to zero.
    """
    num_classes, num_samples = margins.shape
    targets = np.full(margins.shape, 1 / (num_samples + 2) / num_classes)
    targets[labels, np.arange(num_samples)] += 1 - 1 / (num_samples + 2)
    grid = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(margins / temperature) + 1e-300)).sum()
        for temperature in grid
    ]
    return float(grid[np.argmin(losses)])


def identify(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred`` and its probability as ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language by name. Duplicate rows get identical results. No shuffle is required.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return with_udf_fields(df, predict, "text")
