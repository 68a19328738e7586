"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node has a binary label: whether it is or contains content. It has a unary potential from its own
features and a pairwise potential with its parent. Trees are acyclic, so one upward and one downward
pass of sum-product belief propagation give each node's exact marginal probability of being content.
The same passes give the gradient used to learn the potentials from labelled pages.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import arrays
from wardbook.llm.corpus import with_udf_fields
from wardbook.llm.dom import DomForest


def compute_marginals(
    forest: DomForest, unary: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each node is content, and that both it and its parent are.

    A labelling's log-weight is the sum of ``unary`` over its content nodes, plus ``coupling`` over
    those whose parent is also content. Messages are log-odds, vectorised over all nodes at the same depth.
    """
    subtree_logits = unary.astype(np.float64)
    upward_messages = np.zeros(len(unary))
    for level in reversed(forest.levels[1:]):
        upward_messages[level] = np.logaddexp(
            0, subtree_logits[level] + coupling[level]
        ) - np.logaddexp(0, subtree_logits[level])
        np.add.at(subtree_logits, forest.parent[level], upward_messages[level])
    belief = subtree_logits.copy()
    for level in forest.levels[1:]:
        cavity_logits = belief[forest.parent[level]] - upward_messages[level]
        belief[level] += np.logaddexp(
            0, cavity_logits + coupling[level]
        ) - np.logaddexp(0, cavity_logits)
    node_marginals = arrays.sigmoid(belief)
    edge_marginals = node_marginals[forest.parent] * arrays.sigmoid(
        subtree_logits + coupling
    )
    edge_marginals[forest.levels[0]] = 0
    return node_marginals, edge_marginals


@dataclass(frozen=True)
class ContentModel:
    """CRF feature weights in two columns: the unary potential and the pairwise (node-parent) potential."""

    weights: np.ndarray

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = DomForest(pages)
        is_content = forest.is_text & (
            compute_marginals(forest, *(forest.features() @ self.weights).T)[0] >= 0.5
        )
        return [
            " ".join(compress(forest.texts[start:end], is_content[start:end]))
            for start, end in pairwise(forest.offsets)
        ]


def train(
    labelled_df: DataFrame,
    max_pages: int = 1_000,
    max_bytes: int = 10_000_000,
    steps: int = 150,
) -> ContentModel:
    """Train the CRF on pages (``html``) labelled with their main ``text``, one block per line.

    Uses a deterministic sample of at most ``max_pages`` whole pages and ``max_bytes`` in total. Rows with a
    null in either column are dropped. Raises ``ValueError`` if the sample is empty.
    """
    pages_df = (
        labelled_df.select("html", "text")
        .dropna()
        .withColumn("draw", F.xxhash64("html", "text"))
    )
    sizes_df = pages_df.selectExpr(
        "draw", "octet_length(html) + octet_length(text) AS bytes"
    ).filter(f"bytes <= {max_bytes}")
    sample_keys = sizes_df.distinct().orderBy("draw").take(max_pages)
    sample_keys = sample_keys[
        : np.searchsorted(
            np.cumsum([row.bytes for row in sample_keys]), max_bytes, "right"
        )
    ]
    if not sample_keys:
        raise ValueError("there is no labelled page to learn from")
    sample = sorted(
        pages_df.filter(
            F.expr(f"draw IN ({', '.join(str(row.draw) for row in sample_keys)})")
        )
        .distinct()
        .collect()
    )
    return _fit([row.html for row in sample], [row.text for row in sample], steps)


def _fit(
    pages: list[str], main_texts: list[str], steps: int, l2: float = 0.3
) -> ContentModel:
    """Maximise the conditional likelihood with Adam. The loss gradient is expected minus observed features."""
    forest = DomForest(pages)
    content_blocks = [
        {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
    ]
    labels = (
        forest.below(
            [
                text in content_blocks[page] and text != ""
                for page, text in zip(forest.page, forest.texts)
            ]
        )
        > 0
    )
    observed = np.array([labels, labels & (forest.parent != forest.number)])
    # Whiten the features: many are highly correlated, which would slow convergence.
    raw_features = forest.features()
    eigenvalues, eigenvectors = np.linalg.eigh(
        raw_features.T @ raw_features / len(raw_features)
    )
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues + 1e-3)
    features = raw_features @ whitening_matrix
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], 2), np.float32
    )
    for step in range(1, steps + 1):
        residuals = (
            np.array(compute_marginals(forest, *(features @ weights).T), np.float32)
            - observed
        )
        gradient = (residuals @ features).T + l2 * whitening_matrix.T @ (
            whitening_matrix @ weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            0.2
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-6)
        )
    return ContentModel(whitening_matrix @ weights)


def extract(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks with a content
    probability of at least 0.5 are joined with a space. Malformed markup is parsed on a best-effort basis.
    Pages that are null, empty or have no content yield an empty string. Duplicate rows get identical results.
    """

    @F.arrow_udf("text string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        text_batches = [
            pa.array(model.main_texts(arrays.decode_strings(html[batch])))
            for batch in arrays.slice_by_bytes(html, 1 << 19)
        ]
        return pa.StructArray.from_arrays([pa.concat_arrays(text_batches)], ["text"])

    return with_udf_fields(pages_df, extract_main_text, "html")
