"""Graph algorithms as iterative joins. Each iteration is written to shared storage; there is no iteration limit."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet, store_and_measure


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node, neighbour`` edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``source`` to ``target`` edges to a terminal node: one with a self-loop or no outgoing edge.

    ``edges`` must have one row per source. The result adds ``hops`` and ``circular`` and sets ``target`` to
    the terminal node; ``target`` and ``hops`` are null if the path enters a cycle. Uses pointer jumping, so
    each iteration doubles the distance covered.
    """
    paths = edges.selectExpr(
        "source",
        "target",
        "if(source = target, 0, 1) AS hops",
        "source = target AS ended",
    )
    prev_unfinished = None
    while True:
        state = LookupTable.of(
            paths, "source", stored=True, unfinished=expr("count_if(NOT ended)")
        )
        # A terminating path has a node at every shorter distance from its end, so each iteration finishes
        # at least one path unless only circular ones remain.
        if state.measures["unfinished"] in (0, prev_unfinished):
            return state.table.selectExpr(
                "source",
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
                "NOT ended AS circular",
            )
        prev_unfinished = state.measures["unfinished"]
        successors = state.reshaped(
            state.table.selectExpr("source", "struct(target, hops, ended) AS onward")
        )
        paths = successors.join(state.table, on=["target"]).selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``node, neighbour`` edges to its ``component``, identified by its minimum node.

    The minimum nodes themselves are omitted. Alternates large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so long chains converge in a logarithmic number
    of iterations.
    """
    edges = edges.where("node <> neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    while True:
        edges = checkpoint_to_parquet(edges.distinct())
        node_stats = (
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(expr("min(neighbour) AS lowest"), expr("count(*) AS degree"))
        )
        min_neighbours = LookupTable.of(
            node_stats, "node", unsettled=expr("count_if(lowest < node AND degree > 1)")
        )
        if not min_neighbours.measures["unsettled"]:
            return edges.withColumnRenamed("neighbour", "component")

        # Large-star: repoint each edge to the minimum node in its smaller endpoint's neighbourhood.
        joined = min_neighbours.join(edges, "inner", on=["neighbour"])
        large_star = checkpoint_to_parquet(
            joined.selectExpr("node", "least(neighbour, lowest) AS via")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
        small_star = LookupTable.of(
            large_star.groupBy("node").agg(expr("min(via) AS lowest")), "node"
        ).join(large_star, "inner")
        edges = small_star.selectExpr(
            "if(via = lowest, node, via) AS node", "lowest AS neighbour"
        )


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate the ``node, label`` seeds breadth-first along undirected ``node, neighbour`` edges.

    In each iteration, an unlabelled node takes the most common label among its labelled neighbours, with
    ties broken by the smallest label. Assigned labels never change. Returns ``node, label, wave, votes``,
    where ``wave`` is the iteration number; seeds have wave 0 and null votes.
    """
    labelled = seeds.selectExpr(
        "node", "label", "0 AS wave", "cast(NULL AS bigint) AS votes"
    )
    remaining_edges = symmetrize_edges(edges.where("node <> neighbour")).distinct()
    frontiers = []
    for iteration in itertools.count(1):
        frontier = LookupTable.of(labelled, "node", stored=True)
        frontiers.append(frontier.table)
        if not frontier.row_count:
            break
        remaining_edges, metrics = store_and_measure(
            frontier.join(remaining_edges, "anti"), links=count("*")
        )
        if not metrics["links"]:
            break
        # Only the frontier votes: a neighbour from an earlier iteration would already have labelled the node.
        votes = (
            frontier.join(remaining_edges, "inner", on=["neighbour"])
            .groupBy("node", "label")
            .count()
        )
        labelled = votes.groupBy("node").agg(
            expr("min_by(label, struct(-count, label)) AS label"),
            lit(iteration).alias("wave"),
            expr("max(count) AS votes"),
        )
    return reduce(DataFrame.unionByName, frontiers)
