"""Brute-force reference implementations for verifying the graph algorithms."""

from collections.abc import Iterable, Sequence

import numpy as np


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components: list[set[int]] = []
    for a, b in edges:
        if a != b:
            to_merge = [
                component
                for component in components
                if a in component or b in component
            ]
            components = [
                component for component in components if component not in to_merge
            ] + [{a, b}.union(*to_merge)]
    return {node: min(component) for component in components for node in component}


def solve_page_rank(
    edges: Sequence[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist(), strict=True))
