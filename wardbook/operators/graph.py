"""Connected components and PageRank as checkpointed iterative Spark jobs. Edges are never collected to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.operators.skew import lookup_join
from wardbook.sources.scratch import IterationCheckpointer, materialize

_STEPS_PER_STORE = 8
# Salt each node's edges into buckets (``lane``) of about this size to avoid task skew from high-degree nodes.
_EDGES_PER_LANE = 100_000


def star_links(members: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Link each group member to the group's smallest member, returning the grouping ``keys`` and edges ``a < b``.

    This gives the same connectivity as all pairs with only one edge per member. Columns must be non-null.
    ``members`` is scanned several times, so it should be cheap to read.
    """
    bounds = members.groupBy(*keys).agg(
        F.expr(f"min({node_col}) AS a"), F.expr(f"max({node_col}) AS b")
    )
    hubs = materialize(bounds.filter("a < b").drop("b"), "hubs")
    edges = lookup_join(members, hubs, keys, "inner").filter(f"a < {node_col}")
    return edges.selectExpr(*keys, "a", f"{node_col} AS b").distinct()


def _materialize_with_metrics(
    checkpointer: IterationCheckpointer, rows: DataFrame, name: str, **metrics: str
) -> tuple[DataFrame, Row]:
    """Checkpoint ``rows`` and return the checkpointed DataFrame with its aggregate ``metrics``.

    ``observe`` would save a job, but in Spark 4.1 it leaves the session unable to apply fitted MLlib models.
    """
    checkpointed = checkpointer.store(rows, name)
    return checkpointed, checkpointed.agg(*named(**metrics)).first()


def component_roots(links: DataFrame) -> DataFrame:
    """Given bigint edges ``a, b``, return each linked ``node`` and its smallest reachable node as ``component``.

    Uses parallel union-find. Each node takes the minimum of its smaller neighbours as its parent.
    Each iteration points nodes at their grandparents, which halves every path, and moves their other
    edges up to the parents, which merges their trees. The edge count never increases.
    """
    checkpointer = IterationCheckpointer()
    while True:
        edges = (
            links.filter("a <> b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
            .distinct()
        )
        edges = checkpointer.store(edges, "edges")
        endpoints = edges.selectExpr(
            "stack(2, node, lower, lower, bigint(NULL)) AS (node, lower)"
        )
        tree = endpoints.groupBy("node").agg(
            *named(parent="min(lower)", unsettled="count(lower) > 0 AND count(*) > 1")
        )
        tree = checkpointer.store(tree, "parents")
        parents = tree.selectExpr("node", "coalesce(parent, node) AS component")
        if tree.filter("unsettled").isEmpty():
            return parents
        parent_edges = lookup_join(edges, parents, ["node"], "inner")
        parent_edges = lookup_join(
            parent_edges, parents.toDF("lower", "b"), ["lower"], "inner", census=edges
        )
        links = parent_edges.selectExpr(
            "if(lower = component, node, component) AS a", "b"
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Return the output of ``component_roots`` with each component's node count as ``size``."""
    roots = component_roots(links)
    sizes = roots.groupBy("component").agg(*named(size="count(*)"))
    return lookup_join(roots, sizes, ["component"], "inner").select(
        "node", "component", "size"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``source, target, weight`` edges, with one row per pair.

    A node distributes its score in proportion to its outgoing weights; dangling nodes distribute it
    uniformly. Zero-weight edges only declare their nodes. Scores sum to 1, with an L1 error of at
    most ``tolerance``. ``edges`` is scanned several times, so it should be materialized.

    The uniform teleport term only scales the solution. It is therefore held fixed for several iterations,
    which avoids a Spark action between them, and recomputed at each checkpoint.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        *named(outflow="sum(weight)", lanes=f"1 + count(*) DIV {_EDGES_PER_LANE}")
    )
    checkpointer = IterationCheckpointer()
    nodes, totals = _materialize_with_metrics(
        checkpointer, nodes, "nodes", mass="count(*)", passed="count_if(outflow > 0)"
    )
    num_nodes = totals["mass"]
    scores = nodes.withColumn("score", F.lit(1.0))
    if not num_nodes:
        return scores.select("node", "score")

    links = lookup_join(
        edges.filter("weight > 0").withColumnRenamed("source", "node"),
        nodes,
        ["node"],
        "inner",
    )
    links = links.selectExpr(
        "node",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "weight / outflow AS share",
    )
    # Zero-weight self-loops keep every node and its attributes in the result.
    self_loops = nodes.selectExpr(
        "node", "0L AS lane", "node AS target", "0D AS share", "outflow", "lanes"
    )
    transitions = materialize(
        links.unionByName(self_loops, allowMissingColumns=True), "shares"
    )
    while True:
        teleport = (totals["mass"] - damping * totals["passed"]) / num_nodes
        for _ in range(_STEPS_PER_STORE):
            scores = _propagate_scores(scores, transitions, damping, teleport)
        metrics = {
            "mass": "sum(score)",
            "passed": "sum(if(outflow > 0, score, 0))",
            "change": "sum(abs(score - old))",
        }
        scores, totals = _materialize_with_metrics(
            checkpointer, scores, "scores", **metrics
        )
        if 2 * totals["change"] / totals["mass"] * damping / (1 - damping) <= tolerance:
            return scores.select(
                "node", (F.col("score") / totals["mass"]).alias("score")
            )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport: float
) -> DataFrame:
    salted = scores.selectExpr(
        "node", "explode(sequence(0L, lanes - 1)) AS lane", "score"
    )
    aggs = named(
        score=f"{teleport!r}D + {damping!r}D * sum(score * share)",
        old="max(if(lanes IS NULL, NULL, score))",
        outflow="max(outflow)",
        lanes="max(lanes)",
    )
    return (
        transitions.join(salted, ["node", "lane"])
        .groupBy("target")
        .agg(*aggs)
        .withColumnRenamed("target", "node")
    )
