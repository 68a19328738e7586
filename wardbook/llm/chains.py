"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001) on batches of sequences.

The score of a label sequence is the sum of each token's feature weights for its label and the transition weights
between adjacent labels. Label 0 also serves as the start and end state of every sequence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardbook.llm import arrays

# Decoding uses fixed-point weights (integer thousandths), so ties are exact and results do not depend on batching.
_WEIGHT_SCALE = 1_000
_FORBIDDEN_SCORE = -100.0
_LEARNING_RATE = 0.6
_CHUNK_LENGTH = 96


class _PackedSequences:
    """Token ranges sorted by descending length and packed in time-major order, so their k-th tokens are contiguous.

    ``steps[k]`` is the slice for time step ``k``, and ``tokens`` maps each packed position to its token index.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        batch_sizes = np.searchsorted(
            -self.lengths, -np.arange(self.lengths.max(initial=0))
        )
        offsets = arrays.lengths_to_offsets(batch_sizes)
        self.steps = [slice(*pair) for pair in pairwise(offsets.tolist())]
        self.tokens = starts[self.order][
            arrays.ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + arrays.offsets_to_row_indices(offsets)


def _viterbi_forward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    packed: _PackedSequences,
    start_scores: np.ndarray,
) -> np.ndarray:
    """Return the score of the best path ending at each packed position and label."""
    scores = np.ascontiguousarray(emissions[packed.tokens].T)
    previous = start_scores[packed.order].T
    for step in packed.steps:
        scores[:, step] += (
            previous[:, None, : step.stop - step.start] + transitions[:, :, None]
        ).max(axis=0)
        previous = scores[:, step]
    return scores.T


class _ChunkedDecoder:
    """Decode sequences in parallel chunks, since a long sequence would otherwise process only one token per step.

    A chunk is decoded again if the boundary state from its neighbor differs from the one it assumed (Maleki,
    Musuvathi and Mytkowicz, 2014). The result is identical to decoding without chunking.
    """

    def __init__(self, offsets: np.ndarray, stretch: int):
        chunk_counts = -(-np.diff(offsets) // stretch)
        self.number = arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
        self.starts = np.repeat(offsets[:-1], chunk_counts) + stretch * self.number
        self.stops = np.minimum(
            self.starts + stretch, np.repeat(offsets[1:], chunk_counts)
        )

    def forward(
        self, emissions: np.ndarray, transitions: np.ndarray, initial_scores: np.ndarray
    ) -> np.ndarray:
        """Return the best path score for each token and label, starting each sequence from ``initial_scores``."""
        scores = np.empty_like(emissions)
        start_scores = np.tile(initial_scores, (len(self.starts), 1))
        pending = np.arange(len(self.starts))
        has_next = np.append(self.number[1:] > 0, False)
        while len(pending):
            packed = _PackedSequences(
                self.starts[pending], (self.stops - self.starts)[pending]
            )
            scores[packed.tokens] = _viterbi_forward(
                emissions, transitions, packed, start_scores[pending]
            )
            pending = pending[has_next[pending]]
            end_scores = _normalize_scores(scores[self.stops[pending] - 1])
            changed = (end_scores != start_scores[pending + 1]).any(axis=1)
            pending = pending[changed] + 1
            start_scores[pending] = end_scores[changed]
        return scores

    def backward(
        self, scores: np.ndarray, transitions: np.ndarray, next_label: int
    ) -> np.ndarray:
        """Backtrack to recover the labels of the best paths, given the ``next_label`` that follows each sequence."""
        labels = np.zeros(len(scores), np.intp)
        boundary_labels = np.full(len(self.starts), next_label, np.intp)
        pending = np.arange(len(self.starts))
        while len(pending):
            packed = _PackedSequences(
                self.starts[pending], (self.stops - self.starts)[pending]
            )
            next_labels = boundary_labels[pending[packed.order]]
            for step in reversed(packed.steps):
                tokens = packed.tokens[step]
                active_labels = next_labels[: step.stop - step.start]
                labels[tokens] = active_labels[:] = (
                    scores[tokens] + transitions.T[active_labels]
                ).argmax(axis=1)
            pending = pending[self.number[pending] > 0]
            pending = (
                pending[labels[self.starts[pending]] != boundary_labels[pending - 1]]
                - 1
            )
            boundary_labels[pending] = labels[self.stops[pending]]
        return labels


def _normalize_scores(scores: np.ndarray) -> np.ndarray:
    return scores - scores.max(axis=-1, keepdims=True)


def _initial_scores(emissions: np.ndarray) -> np.ndarray:
    """Return the start-state scores, which allow only label 0."""
    scores = np.full(
        emissions.shape[1], np.iinfo(emissions.dtype).min // 2, emissions.dtype
    )
    scores[0] = 0
    return scores


def viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    stretch: int = _CHUNK_LENGTH,
) -> np.ndarray:
    """Decode the best labels for each sequence from integer scores (one row per token). Lower labels win ties."""
    decoder = _ChunkedDecoder(offsets, stretch)
    return decoder.backward(
        decoder.forward(emissions, transitions, _initial_scores(emissions)),
        transitions,
        0,
    )


def viterbi_in_parts(
    get_emissions: Callable[[int], np.ndarray], num_parts: int, transitions: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Like ``viterbi``, for one sequence too long to fit in memory. Yield each part's index and labels in reverse order.

    The forward pass checkpoints only each part's start scores, and the backward pass recomputes the rest from them.
    """

    def run_forward(part: int) -> tuple[_ChunkedDecoder, np.ndarray]:
        emissions = get_emissions(part)
        decoder = _ChunkedDecoder(np.array([0, len(emissions)]), _CHUNK_LENGTH)
        return decoder, decoder.forward(
            emissions,
            transitions,
            start_scores.setdefault(part, _initial_scores(emissions)),
        )

    start_scores: dict[int, np.ndarray] = {}
    for part in range(num_parts - 1):
        _, scores = run_forward(part)
        start_scores[part + 1] = (
            _normalize_scores(scores[-1]) if len(scores) else start_scores[part]
        )
    next_label = 0
    for part in reversed(range(num_parts)):
        decoder, scores = run_forward(part)
        labels = decoder.backward(scores, transitions, next_label)
        next_label = labels[0] if len(labels) else next_label
        yield part, labels


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    packed = _PackedSequences(offsets[:-1], np.diff(offsets))
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        packed.tokens
    ]
    boundary_probs = np.tile(np.eye(len(exp_transitions))[0], (len(offsets) - 1, 1))
    alpha = np.empty_like(exp_emissions)
    prev_alpha = boundary_probs
    for step in packed.steps:
        unnormalized = (
            prev_alpha[: step.stop - step.start] @ exp_transitions * exp_emissions[step]
        )
        prev_alpha = alpha[step] = unnormalized / unnormalized.sum(
            axis=1, keepdims=True
        )

    marginals = np.empty_like(exp_emissions)
    transition_counts = np.zeros_like(exp_transitions)
    messages = boundary_probs.copy()
    for step in reversed(packed.steps):
        active_messages = messages[: step.stop - step.start]
        beta = active_messages @ exp_transitions.T
        normalizer = (alpha[step] * beta).sum(axis=1, keepdims=True)
        transition_counts += (
            (alpha[step] / normalizer).T @ active_messages * exp_transitions
        )
        marginals[packed.tokens[step]] = alpha[step] * beta / normalizer
        active_messages[:] = beta * exp_emissions[step] / normalizer
    transition_counts[0] += marginals[offsets[:-1][np.diff(offsets) > 0]].sum(axis=0)
    return marginals, transition_counts


@dataclass(frozen=True)
class ChainModel:
    """A CRF with integer weights. ``rows`` maps each known feature ID to its row in ``weights``."""

    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label, given one row of feature IDs per feature template."""
        emissions = np.zeros((features.shape[1], len(self.transitions)), np.int32)
        for feature_ids in features:
            emissions += self.weights.take(self.rows.take(feature_ids), axis=0)
        return emissions

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's label on the most likely path."""
        return viterbi(self.emissions(features), self.transitions, offsets)


def likelihood_gradient(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient of the negative log-likelihood: expected counts minus observed counts."""
    residuals, transition_grad = compute_marginals(
        weights[features].sum(axis=0), transitions, offsets
    )
    residuals[np.arange(len(labels)), labels] -= 1
    padded_labels = np.insert(labels, np.unique(offsets), 0)
    np.subtract.at(transition_grad, (padded_labels[:-1], padded_labels[1:]), 1)
    label_grads = [
        np.bincount(features.ravel(), np.tile(column, len(features)), len(weights))
        for column in residuals.T
    ]
    return np.column_stack(label_grads), transition_grad


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    allowed: np.ndarray,
    num_features: int,
    epochs: int = 6,
    batch_size: int = 128,
    l2: float = 0.002,
) -> ChainModel:
    """Maximize the conditional likelihood with AdaGrad. The model only decodes ``allowed`` transitions."""
    known_features, feature_indices = np.unique(features, return_inverse=True)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    weights = np.zeros((len(known_features), len(allowed)))
    transitions = np.where(allowed, 0, _FORBIDDEN_SCORE)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)

    def apply_adagrad(
        params: np.ndarray,
        accumulator: np.ndarray,
        rows: np.ndarray | slice,
        gradient: np.ndarray,
    ) -> None:
        accumulator[rows] += gradient**2
        params[rows] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])

    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(
            rng.permutation(len(lengths)), -(-len(lengths) // batch_size)
        ):
            tokens = arrays.ranges(offsets[batch], lengths[batch])
            batch_offsets = arrays.lengths_to_offsets(lengths[batch])
            active_rows, batch_features = np.unique(
                feature_indices[:, tokens], return_inverse=True
            )
            weight_grad, transition_grad = likelihood_gradient(
                weights[active_rows],
                transitions,
                batch_features,
                labels[tokens],
                batch_offsets,
            )
            apply_adagrad(
                weights,
                weight_accumulator,
                active_rows,
                weight_grad + l2 * weights[active_rows],
            )
            apply_adagrad(
                transitions,
                transition_accumulator,
                slice(None),
                (transition_grad + l2 * transitions) * allowed,
            )

    def quantize(scores: np.ndarray) -> np.ndarray:
        return np.rint(scores * _WEIGHT_SCALE).astype(np.int32)

    rows = np.zeros(num_features, np.int32)
    rows[known_features] = 1 + np.arange(len(known_features))
    weights_with_unknown = np.vstack([np.zeros(len(allowed)), weights])
    return ChainModel(
        rows,
        quantize(weights_with_unknown),
        quantize(np.where(allowed, transitions, 10 * _FORBIDDEN_SCORE)),
    )
