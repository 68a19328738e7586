"""Toxicity classification with multiple-instance learning.

Each sentence gets a logistic score from its word and stem features. A document is toxic if any of
its sentences is, so its score is the noisy-OR of the sentence scores. Training maximises the
likelihood of document-level labels, and the learned sentence scores then locate the toxic spans.

A sentence with no model features scores exactly 0, so length alone cannot make a text toxic. Toxic
labels that no feature explains are absorbed by a leak term shared by all documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import arrays
from wardbook.llm.corpus import sample_training_data, with_udf_fields

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_TERMINATORS_BEFORE_SPACE = [ord(char) for char in ".!?"]
_UNCONDITIONAL_TERMINATORS = [ord(char) for char in "\n。！？"]
_BASE_LOGIT = -10.0
# The training sample is balanced, so with no predictive features an unbounded leak would classify every text as toxic.
_MAX_LEAK = -1.0
_RESULT_SCHEMA = (
    "score double, offences array<struct<start: bigint, stop: bigint, score: double>>"
)


@dataclass(frozen=True)
class _Sentences:
    """A batch of texts split into sentences. ``features`` has one column per word: its hash, then stem hashes or 0."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        codes, text_offsets = arrays.code_points(
            [f"{text}\n" for text in arrays.decode_strings(texts)]
        )
        ends = np.isin(codes, _UNCONDITIONAL_TERMINATORS, kind="sort")
        ends[:-1] |= np.isin(codes[:-1], _TERMINATORS_BEFORE_SPACE, kind="sort") & (
            codes[1:] <= arrays.SPACE
        )
        ends = np.flatnonzero(ends)
        letters = arrays.fold_case(codes)
        word_starts, word_stops = (
            np.flatnonzero(np.diff(letters != arrays.SPACE, prepend=False))
            .reshape(-1, 2)
            .T
        )
        hash_spans = arrays.make_span_hasher(letters)
        features = np.zeros((1 + len(_STEM_LENGTHS), len(word_starts)), np.uint64)
        # Include the trailing space so that a whole word hashes differently from a stem with the same letters.
        features[0] = hash_spans(word_starts, word_stops + 1)
        for row, length in enumerate(_STEM_LENGTHS, 1):
            long_words = np.flatnonzero(word_stops - word_starts >= length)
            features[row, long_words] = hash_spans(
                word_starts[long_words], word_starts[long_words] + length
            )

        word_counts = np.diff(np.searchsorted(word_starts, ends), prepend=0)
        ends = ends[word_counts > 0]
        word_offsets = arrays.lengths_to_offsets(word_counts[word_counts > 0])
        starts = word_starts[word_offsets[:-1]]
        stops = ends + (codes[ends] != ord("\n"))
        offsets = np.searchsorted(starts, text_offsets)
        origin = text_offsets[arrays.offsets_to_row_indices(offsets)]
        return cls(
            starts - origin,
            stops - origin,
            offsets,
            features,
            arrays.offsets_to_row_indices(word_offsets),
        )


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log P(non-toxic)`` for each sentence from its summed weights. Hazards are additive under noisy-OR."""
    return _softplus(_BASE_LOGIT + weight_sums) - _softplus(_BASE_LOGIT)


def _feature_occurrences(
    sentences: _Sentences, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of each occurrence of a feature in the sorted ``vocabulary``."""
    features = sentences.features.ravel()
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[features.astype(np.uint16)])
    feature_idx = np.searchsorted(vocabulary, features[candidates]).clip(
        max=len(vocabulary) - 1
    )
    found = vocabulary[feature_idx] == features[candidates]
    return (
        sentences.sentence_of_word[candidates[found] % sentences.features.shape[1]],
        feature_idx[found],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of toxic word and stem features. ``leak`` is the logit of toxicity not explained by any sentence."""

    features: np.ndarray
    weights: np.ndarray
    leak: float = _BASE_LOGIT

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences = _Sentences.of(texts)
        sentence_idx, feature_idx = _feature_occurrences(sentences, self.features)
        hazard = _hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.starts))
        )
        total = _softplus(self.leak) + np.bincount(
            arrays.offsets_to_row_indices(sentences.offsets), hazard, len(texts)
        )
        scores = -np.expm1(-hazard)
        flagged = np.flatnonzero(scores >= threshold)
        spans = {
            "start": sentences.starts[flagged],
            "stop": sentences.stops[flagged],
            "score": scores[flagged],
        }
        offences = arrays.to_struct_list_array(
            np.searchsorted(flagged, sentences.offsets), **spans
        )
        return pa.StructArray.from_arrays(
            [pa.array(-np.expm1(-total)), offences], ["score", "offences"]
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 8_000_000,
    num_steps: int = 300,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Samples at most ``max_rows`` untruncated texts and ``max_bytes`` in total, half from each class. Null
    and other labels are ignored. If either class is missing, returns an empty model that flags nothing.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    sample = sample_training_data(documents, valid_labels, max_rows, max_bytes)
    if len(sample["label"].unique()) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    return _fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, num_steps
    )


def _fit(texts: pa.Array, labels: np.ndarray, num_steps: int) -> ToxicityModel:
    dedup_mask = _near_dedup_mask(texts, labels)
    texts = texts.filter(dedup_mask)
    labels = labels[dedup_mask]
    features, penalties = _candidate_features(texts, labels)
    feature_mask = ~_redundant_stem_mask(texts, features)
    features = features[feature_mask]
    penalties = penalties[feature_mask]

    sentence_counts, occurrences = [], []
    for batch in arrays.slice_by_bytes(texts):
        sentences = _Sentences.of(texts[batch])
        sentence_idx, feature_idx = _feature_occurrences(sentences, features)
        occurrences.append([sentence_idx + sum(sentence_counts), feature_idx])
        sentence_counts.extend(np.diff(sentences.offsets).tolist())
    doc_idx = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(sentence_counts))
    weights, leak = _maximise_likelihood(
        *np.hstack(occurrences), doc_idx, labels, penalties, num_steps
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask keeping one example per near-duplicate group, so repeated benign words do not look predictive."""
    seen, keep_mask = set(), []
    for batch in arrays.slice_by_bytes(texts):
        words = arrays.Words.of(texts[batch])
        hash_spans = arrays.make_span_hasher(words.hashes())
        for start, stop, label in zip(
            words.offsets[:-1], words.offsets[1:], labels[batch], strict=True
        ):
            idx = np.arange(start, stop)
            sketch = {
                (label, value)
                for value in np.sort(hash_spans(idx, np.minimum(idx + 5, stop)))[
                    :4
                ].tolist()
            }
            keep_mask.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return np.array(keep_mask)


def _candidate_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic documents and their adaptive L1 penalty weights.

    Each weight is the probability that the association is spurious, given the number of features tested.
    """
    doc_features = {True: [], False: []}
    exposure = np.ones(2)
    for batch in arrays.slice_by_bytes(texts):
        sentences = _Sentences.of(texts[batch])
        bounds = np.searchsorted(sentences.sentence_of_word, sentences.offsets)
        for start, stop, label in zip(
            bounds[:-1], bounds[1:], labels[batch].tolist(), strict=True
        ):
            sorted_features = np.sort(sentences.features[:, start:stop], axis=None)
            doc_features[label].append(
                sorted_features[arrays.run_starts(sorted_features)]
            )
            exposure[int(label)] += len(doc_features[label][-1])
    features, toxic_counts = np.unique(
        np.concatenate(doc_features.pop(True)), return_counts=True
    )
    clean_features = np.sort(np.concatenate(doc_features.pop(False)))
    clean_counts = np.searchsorted(clean_features, features, "right") - np.searchsorted(
        clean_features, features
    )
    prior = max(exposure[1] / exposure.sum(), labels.mean())
    toxic_rate = (toxic_counts + 0.1 * prior) / (toxic_counts + clean_counts + 0.1)
    log_ratio = toxic_counts * np.log(toxic_rate / prior) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - prior)
    )
    is_candidate = (
        (features != 0) & (toxic_counts >= 2) & (toxic_rate > prior) & (log_ratio > 2)
    )
    return features[is_candidate], arrays.sigmoid(
        np.log(len(features) + 1) - log_ratio[is_candidate]
    )


def _redundant_stem_mask(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """Return a mask of the stems that only occur as a prefix of a single longer stem.

    They would absorb part of its weight and cause false positives on benign words with the same prefix.
    """
    stem_pairs = [np.zeros((2, 0), np.uint64)]
    for batch in arrays.slice_by_bytes(texts):
        stems = _Sentences.of(texts[batch]).features[1:]
        shorter = stems[:-1].ravel()
        longer = stems[1:].ravel()
        is_feature = np.isin(shorter, features, kind="sort")
        stem_pairs.append(np.stack([shorter[is_feature], longer[is_feature]]))
    shorter, longer = np.unique(np.hstack(stem_pairs), axis=1)
    stems, first_idx, extension_counts = np.unique(
        shorter, return_index=True, return_counts=True
    )
    return np.isin(features, stems[(extension_counts == 1) & (longer[first_idx] != 0)])


def likelihood_gradient(
    params: np.ndarray,
    sent_idx: np.ndarray,
    feat_idx: np.ndarray,
    doc_idx: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood. ``params`` holds the weights followed by the leak.

    ``sent_idx`` and ``feat_idx`` have one entry per feature occurrence; ``doc_idx`` maps sentences to documents.
    """
    weights, leak = params[:-1], params[-1]
    weight_sums = np.bincount(sent_idx, weights[feat_idx], len(doc_idx))
    hazard = _softplus(leak) + np.bincount(doc_idx, _hazard(weight_sums), len(labels))
    d_hazard = np.where(labels, np.exp(-hazard) / np.expm1(-hazard), 1.0)
    d_logit = d_hazard[doc_idx] * arrays.sigmoid(_BASE_LOGIT + weight_sums)
    return np.append(
        np.bincount(feat_idx, d_logit[sent_idx], len(weights)),
        d_hazard.sum() * arrays.sigmoid(leak),
    )


def _maximise_likelihood(
    sent_idx: np.ndarray,
    feat_idx: np.ndarray,
    doc_idx: np.ndarray,
    labels: np.ndarray,
    l1: np.ndarray,
    num_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak with projected Adam.

    Weights are non-negative, so one word cannot cancel out another. The L1 penalty starts after a
    warm-up, because a weight must grow for several steps before it noticeably affects the likelihood.
    """
    params = np.append(np.zeros(len(l1)), _BASE_LOGIT / 2)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    active_sentences, sent_idx = np.unique(sent_idx, return_inverse=True)
    for step in range(1, num_steps + 1):
        gradient = likelihood_gradient(
            params, sent_idx, feat_idx, doc_idx[active_sentences], labels
        )
        gradient[:-1] += l1 * (step > num_steps // 5)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            0.5
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        params[:-1] = params[:-1].clip(0, -2 * _BASE_LOGIT)
        params[-1] = params[-1].clip(1.5 * _BASE_LOGIT, _MAX_LEAK)
    return params[:-1], float(params[-1])


def score(df: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add a document-level ``score`` (0 to 1) and ``offences`` for each ``text``, without a shuffle.

    ``offences`` lists the sentences scoring at least ``threshold``, with zero-based ``start`` and ``stop``
    character offsets. Null or empty texts, and texts of any length with no model features, get no
    offences and the minimum score. Duplicate rows get identical scores.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.judge(texts[batch], threshold)
                for batch in arrays.slice_by_bytes(texts)
            ]
        )

    return with_udf_fields(df, score_texts, "text")


def drop_toxic_rows(
    df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all input columns unchanged."""
    wrapped = df.select(F.struct("*").alias("row"), "text")
    return score(wrapped, model).filter(F.col("score") < threshold).select("row.*")
