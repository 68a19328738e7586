import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wardbook.llm import clustering

POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=25
)


def nearest(vector, centroids) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, using brute-force search."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_k_means(rows, dimensions, num_clusters, num_iterations) -> list[tuple]:
    def is_valid(values) -> bool:
        return (
            values
            and len(values) == dimensions
            and all(x is not None and math.isfinite(x) for x in values)
        )

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    vectors = [
        (vec_id, [math.floor(256 * x) for x in values])
        for vec_id, values in rows
        if is_valid(values)
    ]
    sorted_by_hash = sorted(
        vectors, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in sorted_by_hash[:num_clusters]]
    for _ in range(num_iterations):
        labels = [nearest(vector, centroids)[1] for _, vector in vectors]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels, strict=True)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(axis) // len(members) for axis in zip(*members, strict=True)
            ]
    assignments = [(vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors]
    inertia = Counter()
    for _, distance, label in assignments:
        inertia[label] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (vec_id, label, distance, inertia[label], inertia.total(), digests[label])
        for vec_id, distance, label in assignments
    ]


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    conflicting_columns = dict.fromkeys(
        ["cluster", "distance", "vector", "draw", "x"], F.lit("other")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


@settings(max_examples=500)
@given(POINTS, POINTS)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    centroids, vectors
):
    clusters, distances = clustering.OrchardIndex(np.array(centroids)).nearest(
        np.array(vectors)
    )
    assert list(zip(distances, clusters, strict=True)) == [
        nearest(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize("centroids", [[[-5], [5]], [[5], [-5]]])
def test_centroid_at_exactly_twice_the_distance_is_not_pruned(centroids):
    assert clustering.OrchardIndex(np.array(centroids)).nearest(np.array([[0]]))[
        0
    ].tolist() == [0]


def test_search_prunes_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (200, 6))
    vectors = centroids.repeat(10, axis=0) + rng.integers(-20, 20, (2_000, 6))
    index = clustering.OrchardIndex(centroids)
    assert index.nearest(vectors)[0].tolist() == np.arange(200).repeat(10).tolist()
    assert index.comparisons < 0.15 * len(centroids) * len(vectors)


def test_squared_distances_do_not_overflow_silently():
    assert clustering.squared_distances(
        np.array([[3_000_000_000]]), np.array([[1]])
    ) == [2_999_999_999**2]
    with pytest.raises(OverflowError):
        clustering.squared_distances(np.array([[4_000_000_000]]), np.array([[0]]))


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_match_reference_k_means(spark, clusters):
    rows = list(
        enumerate(np.random.default_rng(1).normal(0, 0.02, (120, 3)).tolist(), -10)
    )
    rows += [(200 + i, [0.5, -0.5, 0.0]) for i in range(60)]
    rows += [rows[0], (rows[1][0], [9.0, 9.0, 9.0]), (None, [-0.001, 0.0, 1e4])]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows += enumerate(invalid_vectors, 300)
    assert_rows_equal(
        clustering.cluster(embeddings(spark, rows), 3, clusters, rounds=3),
        reference_k_means(rows, 3, clusters, 3),
    )


def test_input_without_valid_vectors_returns_no_rows(spark):
    for rows in ([], [(1, None)]):
        assert clustering.cluster(embeddings(spark, rows), 3, 5).collect() == []
