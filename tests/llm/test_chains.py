from itertools import pairwise, product

import numpy as np
import pytest

from wardbook.llm import arrays, chains

NUM_LABELS = 3


def path_score(emissions, transitions, path) -> float:
    return sum(emissions[range(len(path)), list(path)]) + sum(
        transitions[pair] for pair in pairwise([0, *path, 0])
    )


def all_paths(length: int) -> list[tuple]:
    return list(product(range(NUM_LABELS), repeat=length))


@pytest.mark.parametrize("stretch", [1, 2, 3, 96])
def test_viterbi_matches_brute_force_for_any_chunk_size(stretch):
    rng = np.random.default_rng(stretch)
    for _ in range(12):
        offsets = arrays.lengths_to_offsets(rng.integers(0, 7, 4))
        emissions = rng.integers(-2, 3, (offsets[-1], NUM_LABELS), np.int32)
        transitions = rng.integers(-4, 5, (NUM_LABELS, NUM_LABELS), np.int32)
        labels = chains.viterbi(emissions, transitions, offsets, stretch)
        for start, stop in pairwise(offsets):
            costs = {
                path: -path_score(emissions[start:stop], transitions, path)
                for path in all_paths(stop - start)
            }
            assert tuple(labels[start:stop]) == min(
                costs, key=lambda path: (costs[path], path[::-1])
            )


def test_viterbi_backtracks_from_last_token_across_all_chunks():
    emissions = np.zeros((500, 2), np.int32)
    transitions = np.array([[0, -50], [-50, 0]], np.int32)
    emissions[0, 1] = 60
    for last_emission, expected_label in ((30, 0), (60, 1)):
        emissions[-1, 1] = last_emission
        assert set(
            chains.viterbi(emissions, transitions, np.array([0, 500]), stretch=16)
        ) == {expected_label}


def test_viterbi_in_parts_matches_full_sequence_decoding():
    rng = np.random.default_rng(0)
    for length in [*range(8), *[250] * 20]:
        emissions = rng.integers(-2, 3, (length, NUM_LABELS), np.int32)
        transitions = rng.integers(-9, 10, (NUM_LABELS, NUM_LABELS), np.int32)
        parts = np.split(emissions, np.sort(rng.integers(0, length + 1, 4)))
        decoded = dict(
            chains.viterbi_in_parts(parts.__getitem__, len(parts), transitions)
        )
        expected = chains.viterbi(emissions, transitions, np.array([0, length]))
        assert np.array_equal(
            np.concatenate([decoded[part] for part in range(len(parts))]), expected
        )


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 8])
    features = rng.integers(0, 5, (2, 8))
    labels = rng.integers(0, NUM_LABELS, 8)
    weights = rng.normal(size=(5 + NUM_LABELS, NUM_LABELS))

    def loss(weights: np.ndarray) -> float:
        emissions = weights[features].sum(axis=0)
        total = 0
        for start, stop in pairwise(offsets):
            scores = [
                path_score(emissions[start:stop], weights[5:], path)
                for path in all_paths(stop - start)
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                emissions[start:stop], weights[5:], labels[start:stop]
            )
        return total

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = np.vstack(
        chains.likelihood_gradient(weights[:5], weights[5:], features, labels, offsets)
    )
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)
