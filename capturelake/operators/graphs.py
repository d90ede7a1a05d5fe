"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected into a single row. State is checkpointed to shared storage, so losing an executor
costs only the iterations since the last checkpoint. Each checkpoint releases the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from capturelake.operators.relational import splittable_join
from capturelake.session import IterationCheckpointer, materialize

_RANK_ITERATIONS_PER_CHECKPOINT = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the degrees and PageRank ``score`` of each ``node``, given distinct ``source`` to ``target`` edges.

    Every node starts with unit mass, and each iteration propagates the previous iteration's damped ``flow`` along the
    edges. Scores are the totals normalized to sum to 1; redistributing the mass of dangling nodes would only rescale
    them. The maximum remaining flow bounds the relative error of every total, so ``tolerance`` is a guaranteed bound
    on the relative error of every score.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance positive"
        )
    edges = materialize(edges.select("source", "target"))
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, arrives, leaves)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("arrives").alias("in_degree"), F.sum("leaves").alias("out_degree")
    )
    weighted = splittable_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select("node", "target", (damping / col("out_degree")).alias("weight"))
    # Zero-weight self-loops keep every node in the output of each iteration.
    weighted = materialize(
        weighted.unionByName(nodes.selectExpr("node", "node AS target", "0D AS weight"))
    )

    ranks = (
        weighted.filter("node = target")
        .select("node")
        .distinct()
        .selectExpr("node", "1D AS total", "1D AS flow")
    )
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_RANK_ITERATIONS_PER_CHECKPOINT):
            ranks = (
                splittable_join(weighted, ranks, ["node"])
                .groupBy(expr("target AS node"))
                .agg(
                    expr("1 + sum(weight * total) AS total"),
                    expr("sum(weight * flow) AS flow"),
                )
            )
        ranks = checkpointer.advance(ranks)
        max_flow, grand_total = ranks.agg(F.max("flow"), F.sum("total")).first()
        if (max_flow or 0) <= tolerance / (1 + tolerance):
            return nodes.join(
                ranks.select("node", (col("total") / grand_total).alias("score")),
                "node",
            )


def resolve_chains(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Resolve each ``node`` to its terminal ``target`` and number of ``hops``, given one outgoing edge per node.

    Both are null for chains that lead to a cycle. Pointer jumping doubles the distance covered in each iteration.
    If an iteration resolves no chains, no longer chains can exist, so all remaining ones lead to cycles.
    """
    keys = [*within, "node"]
    checkpointer = IterationCheckpointer()
    chains = edges.selectExpr(*keys, "target", "1L AS hops", "false AS ended")
    previous_count = None
    while True:
        successors = chains.selectExpr(
            *within, "node AS target", "struct(target, hops, ended) AS onward"
        )
        advanced = splittable_join(
            chains.filter("NOT ended"), successors, [*within, "target"], "left"
        ).selectExpr(
            *keys,
            "nvl2(onward, onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        chains = checkpointer.advance(advanced.unionByName(chains.filter("ended")))
        unresolved_count = chains.filter("NOT ended").count()
        if unresolved_count in (0, previous_count):
            return chains.selectExpr(
                *keys,
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
            )
        previous_count = unresolved_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected ``source`` to ``target`` edges.

    Self-loops are ignored. A component is identified by its minimum node. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), turn it into a star rooted at that node
    without increasing the edge count.
    """
    ordered = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.advance(ordered.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    roots = current_edges.selectExpr("low AS node", "low AS component").distinct()
    return current_edges.selectExpr("high AS node", "low AS component").unionByName(
        roots
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = splittable_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = splittable_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
