"""Lloyd's k-means on quantized embeddings, using Orchard's algorithm (1991) for nearest-centroid search.

Each centroid keeps a list of the others, sorted by distance. The search scans the list of the current best
centroid and restarts on a neighbour's list as soon as that neighbour is closer. By the triangle inequality it can
stop at the first entry more than twice the current best distance away. Exact integer sums are order-independent,
so the clusters do not depend on how the vectors are partitioned.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.llm import arrays
from wardbook.llm.corpus import store, materialize_result
from wardbook.schemas import BIGINT, INT, TEXT, columns
from wardbook.sources.local import from_rows

# The neighbour lists use 12 bytes per centroid pair in every task: 200 MB at this limit.
MAX_CLUSTERS = 4_096

_MAX_BATCH_CELLS = 1 << 19
_ASSIGNMENT_SCHEMA = columns(vec_id=BIGINT, cluster=INT, distance=BIGINT)
_CLUSTER_SCHEMA = columns(
    cluster=INT, cluster_inertia=BIGINT, inertia=BIGINT, centroid_sha256=TEXT
)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared distances. Raises ``OverflowError`` if one does not fit in 64 bits."""
    max_abs = max(
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    if (2 * max_abs) ** 2 * left.shape[-1] >= 1 << 63:
        return np.square(left.astype(object) - right).sum(axis=-1).astype(np.int64)
    differences = left - right
    return np.einsum("ij,ij->i", differences, differences)


class OrchardIndex:
    """Nearest-centroid index using sorted neighbour lists. ``comparisons`` counts distances computed in searches."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.comparisons = centroids, 0
        self.gaps = np.array(
            [squared_distances(centroids, centroid) for centroid in centroids]
        )
        self.neighbours = np.array(
            [np.argsort(row, kind="stable").astype(np.int32) for row in self.gaps]
        )
        self.gaps.sort(axis=1)
        # Start each search from the nearest centroid along the centroids' first principal component.
        self.axis = np.linalg.svd(
            centroids - centroids.mean(axis=0), full_matrices=False
        ).Vh[0]
        self.along = np.argsort(centroids @ self.axis)
        self.borders = np.convolve(centroids[self.along] @ self.axis, [0.5, 0.5])[1:-1]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance (vectorized). Ties go to the lowest index."""
        n_centroids = len(self.centroids)
        best = self.along[np.searchsorted(self.borders, vectors @ self.axis)]
        best_dist = squared_distances(vectors, self.centroids[best])
        active = np.arange(len(vectors))
        cursor = np.zeros(len(vectors), np.intp)
        visited = np.zeros((len(vectors), n_centroids), bool)
        visited[active, best] = True
        while len(active):
            # Distances are squared, so the 2x bound becomes 4x. A candidate exactly on the bound may still tie.
            active = active[
                (self.gaps[best[active], cursor[active]] - 1) // 4 < best_dist[active]
            ]
            candidates = self.neighbours[best[active], cursor[active]]
            cursor[active] += 1
            unvisited = ~visited[active, candidates]
            pending = active[unvisited]
            candidates = candidates[unvisited]
            visited[pending, candidates] = True
            dist = squared_distances(vectors[pending], self.centroids[candidates])
            closer = (dist < best_dist[pending]) | (dist == best_dist[pending]) & (
                candidates < best[pending]
            )
            improved = pending[closer]
            best[improved], best_dist[improved], cursor[improved] = (
                candidates[closer],
                dist[closer],
                0,
            )
            active = active[cursor[active] < n_centroids]
        self.comparisons += int(visited.sum())
        return best, best_dist


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int = 256
) -> DataFrame:
    """Return ``vec_id, vector``, with each component ``x`` of ``embedding`` quantized to ``floor(scale * x)``.

    Drops embeddings that are null, have the wrong dimension, or contain a null or non-finite component.
    """
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        embeddings.select("vec_id", "embedding")
        .filter(is_valid)
        .selectExpr("bigint(vec_id) AS vec_id", vector_expr)
    )


def init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Return up to ``clusters`` vectors as initial centroids, in ascending order of the SHA-256 of ``seed:vec_id``.

    Vectors with duplicate ids are ordered by their components, and null ids sort last.
    """
    if not 0 < clusters <= MAX_CLUSTERS:
        raise ValueError(f"there must be from 1 to {MAX_CLUSTERS} clusters")
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        vectors.select(id_hash.alias("draw"), "vector")
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .take(clusters)
    )
    return np.array([row.vector for row in sample], np.int64)


def _find_nearest_centroids(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-limited chunks of rows with their vectors, cluster assignments and squared distances."""
    index = OrchardIndex(centroids)
    chunk_size = 1 + _MAX_BATCH_CELLS // max(centroids.shape[1], len(centroids) // 16)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            vectors = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
            yield chunk, vectors, *index.nearest(vectors)


def update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration, setting each centroid to the floored mean of its vectors. Empty clusters are unchanged.

    Each task emits one partial sum per cluster and component, so large clusters do not skew the shuffle.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for _, points, labels, _ in _find_nearest_centroids(batches, centroids):
            order = np.argsort(labels)
            starts = arrays.run_starts(labels[order])
            totals[labels[order[starts]]] += np.add.reduceat(points[order], starts)
            counts += np.bincount(labels, minlength=len(centroids))
        counts = np.repeat(counts, centroids.shape[1])
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            [cells, totals.ravel()[cells], counts[cells]], ["cell", "total", "members"]
        )

    partial_df = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total bigint, members bigint"
    )
    sums = (
        partial_df.groupBy("cell")
        .agg(*named(total="sum(total)", members="sum(members)"))
        .toArrow()
    )
    updated = centroids.copy()
    updated.put(
        sums["cell"].to_numpy(), sums["total"].to_numpy() // sums["members"].to_numpy()
    )
    return updated


def fit(vectors: DataFrame, clusters: int, rounds: int, seed: int) -> np.ndarray:
    """Fit centroids to ``quantize_embeddings`` output, stopping at convergence or after ``rounds`` iterations."""
    centroids = init_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        previous = centroids
        centroids = update_centroids(vectors, centroids)
        if np.array_equal(previous, centroids):
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id, cluster, distance`` (squared) for each quantized vector, without a shuffle."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, labels, distances in (
            _find_nearest_centroids(batches, centroids) if len(centroids) else ()
        ):
            yield pa.record_batch(
                [chunk["vec_id"], labels.astype(np.int32), distances],
                _ASSIGNMENT_SCHEMA.names,
            )

    return vectors.mapInArrow(assign_partition, _ASSIGNMENT_SCHEMA)


def cluster(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 5,
    seed: int = 2,
    scale: int = 256,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` into ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``cluster_inertia`` and ``inertia`` are the per-cluster and overall sums of squared distances.
    ``centroid_sha256`` hashes the centroid's comma-separated components. Ties go to the lowest cluster id.
    All valid rows are included, even duplicates and rows with a null id. Empty input returns no rows, and
    other columns are ignored. Raises an error if a squared distance overflows 64 bits.
    """
    centroids = np.zeros((0, dimensions), np.int64)

    def fit_and_assign() -> DataFrame:
        nonlocal centroids
        vectors = store(quantize_embeddings(embeddings, dimensions, scale), "vectors")
        centroids = fit(vectors, clusters, rounds, seed)
        return assign_clusters(vectors, centroids)

    assigned_df = materialize_result(fit_and_assign, "clusters")
    inertias = dict(assigned_df.groupBy("cluster").sum("distance").collect())
    total_inertia = sum(inertias.values())
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    stats = [
        (cluster_id, inertia, total_inertia, digests[cluster_id])
        for cluster_id, inertia in inertias.items()
    ]
    enriched_df = assigned_df.join(
        F.broadcast(from_rows(embeddings.sparkSession, stats, _CLUSTER_SCHEMA)),
        "cluster",
    )
    return enriched_df.select(*assigned_df.columns, *_CLUSTER_SCHEMA.names[1:])
