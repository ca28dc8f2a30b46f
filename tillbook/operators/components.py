"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import find_hot_keys, salted_join
from tillbook.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return ordered.filter("node != neighbour").distinct()


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the node with the lowest seeded hash among itself and its neighbours.

    Returns each node's ``label`` and the remaining edges between labels.
    """
    directed = _symmetrize_edges(edges)
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("priority"), F.col(name).alias("id")
        )
        for name in directed.columns
    ]
    labels = materialize(
        directed.groupBy("node").agg(F.min(F.least(*endpoints))["id"].alias("label"))
    )
    hot_nodes = find_hot_keys(directed, "node")
    relabelled = salted_join(edges, labels, "node", hot_keys=hot_nodes)
    relabelled = salted_join(
        relabelled,
        labels.toDF("neighbour", "other_label"),
        "neighbour",
        hot_keys=hot_nodes,
    )
    return labels, materialize(
        _deduplicate_edges(relabelled.select("label", "other_label"))
    )


def component_labels(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Map each ``node`` with a neighbour to a ``label``, a representative node of its component.

    Each iteration shrinks the graph by a constant factor on average and drops fully contracted
    components, so even a long chain converges in a logarithmic number of iterations. Neighbours
    are aggregated, never collected into lists. Each iteration is materialized to truncate lineage
    and tolerate executor loss. If provided, ``finalize`` labels the remaining graph in one step
    once it has at most ``edge_threshold`` edges.
    """
    remaining_edges = materialize(_deduplicate_edges(edges))
    label_history = []
    while (edge_count := remaining_edges.count()) or not label_history:
        if finalize and edge_count <= edge_threshold:
            label_history.append(finalize(remaining_edges))
            break
        labels, remaining_edges = _contract_graph(
            remaining_edges, seed=len(label_history)
        )
        label_history.append(labels)

    resolved = label_history.pop()
    for labels in reversed(label_history):
        resolved = salted_join(
            labels, resolved.toDF("label", "later_label"), "label", "left"
        ).select("node", F.coalesce("later_label", "label").alias("label"))
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with a neighbour to its component's minimum (``least``) and ``size``."""
    labels = materialize(component_labels(edges))
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return salted_join(labels, components, "label").drop("label")


def link_to_min_node(members: DataFrame, node_col: str) -> DataFrame:
    """Group nodes by all other columns and link each to its group's minimum node, ``hub``.

    This connects a group of n nodes with n - 1 edges instead of one per pair. ``members`` is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    group_keys = [name for name in members.columns if name != node_col]
    hubs = (
        members.groupBy(*group_keys)
        .agg(F.min(node_col).alias("hub"), F.count("*").alias("_members"))
        .filter("_members > 1")
        .drop("_members")
    )
    return salted_join(members, hubs, group_keys).filter(
        F.col(node_col) != F.col("hub")
    )
