"""Iterative graph algorithms. The number of iterations grows with the logarithm of the longest path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.runtime import checkpoint, store, store_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its connected component.

    Root nodes are omitted. This is the alternating star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), implemented with aggregations and joins to avoid collecting adjacency lists.
    """
    oriented_edges = store(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        symmetric_edges = oriented_edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("root > node")
            .selectExpr("root AS node", "lowest AS root")
        )
        small_star = _with_min_neighbour(large_star.distinct()).selectExpr(
            "explode(array(node, root))", "lowest"
        )
        oriented_edges = store(_orient_edges(small_star))
    return oriented_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its higher to its lower node, dropping self-loops and duplicates."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each node and its neighbours.

    The rebalance hint forces a shuffle on both sides of the join, which Spark needs to split a high-degree node
    across tasks.
    """
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(root)) AS lowest")
    )
    return edges.join(min_neighbours.hint("rebalance"), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.expr("count_if(points) AS outgoing"), F.expr("count(*) AS degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()


def resolve_chains(edges: DataFrame, group_cols: Sequence[str], goal: str) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` until the ``goal`` expression is true, multiplying ``factor``.

    Nodes must be unique within ``group_cols``. The ``status`` is resolved, broken (a next node is missing) or
    circular; ``hops`` and ``factor`` cover the whole chain if it is resolved and are null otherwise.

    Uses pointer jumping: each iteration extends a pending chain with the chain of the node it points to, doubling
    its length. The shortest pending acyclic chain always terminates in the next iteration, so if an iteration
    terminates none, all remaining chains lead into cycles. Nodes that reach the goal in one hop skip the iterations.
    """
    node_keys = [*group_cols, "node"]
    next_keys = [*group_cols, "next"]
    initial_chains = checkpoint(
        edges.selectExpr(
            *node_keys,
            "next",
            "factor",
            "1L AS hops",
            f"if({goal}, 'resolved', NULL) AS status",
        )
    )
    single_hop = initial_chains.filter("status IS NOT NULL")
    chains = initial_chains.filter("status IS NULL")
    terminals = store(
        single_hop.join(
            chains.selectExpr(*group_cols, "next AS node").distinct(),
            node_keys,
            "left_semi",
        )
    )
    prev_pending_count, pending_count = None, -1
    while pending_count not in (0, prev_pending_count):
        successors = chains.unionByName(terminals).selectExpr(
            *group_cols, "node AS next", "struct(next, factor, hops, status) AS onward"
        )
        extended_chains = chains.join(successors, next_keys, "left").selectExpr(
            *node_keys,
            "if(status IS NULL, onward.next, next) AS next",
            "if(status IS NULL, factor * onward.factor, factor) AS factor",
            "if(status IS NULL, hops + onward.hops, hops) AS hops",
            "coalesce(status, if(onward IS NULL, 'broken', onward.status)) AS status",
        )
        prev_pending_count = pending_count
        chains, (pending_count,) = store_with_metrics(
            extended_chains, "count_if(status IS NULL)"
        )
    return chains.unionByName(single_hop).selectExpr(
        *node_keys,
        "coalesce(status, 'circular') AS status",
        "CAST(if(status = 'resolved', hops, NULL) AS int) AS hops",
        "if(status = 'resolved', factor, NULL) AS factor",
    )
