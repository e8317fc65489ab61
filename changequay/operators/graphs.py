"""Iterative graph algorithms: connected components and ancestor lookup.

Both need a number of iterations logarithmic in the longest path. Each iteration is materialized to
shared storage, so losing an executor recomputes at most that iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.operators.joins import Lookup
from changequay.workspace import materialize


def group_by_shared_items(memberships: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected through shared items.

    ``memberships`` has non-null ``node`` and ``item`` columns. Returns each ``node`` with the
    ``least_node`` and ``group_size`` of its group.

    Components are computed on a graph that links each item to its node's minimum item. This avoids
    generating all pairs, and the many single-item nodes add no edges, however frequent their item is.
    """
    memberships = materialize(memberships.select("node", "item"), "memberships")
    min_items = materialize(
        memberships.groupBy("node").agg(F.min("item").alias("home")), "homes"
    )
    item_edges = memberships.join(min_items, "node").select("item", "home")
    labels = Lookup.of(
        component_labels(item_edges.toDF("node", "other")).toDF("home", "label")
    )

    nodes = labels.join_to(min_items, "home", "left").select(
        "node", F.coalesce("label", "home").alias("label")
    )
    return _add_component_stats(nodes)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked to some ``other``, with its component's ``least_node`` and ``group_size``."""
    return _add_component_stats(component_labels(edges))


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` that has an edge a ``label`` that uniquely identifies its connected component.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
    Contractions", 2018): nodes are ordered randomly, and each merges into the first node within two
    hops. The graph shrinks with each iteration. The label is one of the component's nodes.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for seed in count():
        if edges.isEmpty():
            break
        symmetric_edges = edges.unionByName(
            edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        )
        min_sort_key = F.min(
            F.least(_random_sort_key("node", seed), _random_sort_key("other", seed))
        )
        one_hop_min = Lookup.of(
            symmetric_edges.groupBy("other").agg(min_sort_key.alias("first"))
        )
        # A neighbour's one-hop minimum already covers both the node itself and that neighbour.
        mapping = Lookup.of(
            one_hop_min.join_to(symmetric_edges, "other")
            .groupBy("node")
            .agg(F.min("first")["node"].alias("label"))
        )
        mappings.append(mapping.table)
        partly_relabelled = mapping.join_to(edges, "node").select(
            F.col("other").alias("node"), F.col("label").alias("other")
        )
        relabelled = mapping.join_to(
            (
                partly_relabelled
                if mapping.is_small
                else materialize(partly_relabelled, "edges")
            ),
            "node",
        )
        edges = _normalize_edges(
            relabelled.select(F.col("label").alias("node"), "other")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = Lookup.of(labels.toDF("label", "final")).join_to(
            mapping, "label", "left"
        )
        labels = labels.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _add_component_stats(labels: DataFrame) -> DataFrame:
    labels = materialize(labels, "nodes")
    stats = labels.groupBy("label").agg(
        F.min("node").alias("least_node"), F.count("*").alias("group_size")
    )
    return Lookup.of(stats).join_to(labels, "label").drop("label")


def _random_sort_key(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct(),
        "edges",
    )


def find_nearest_marked_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the nearest marked ancestor (``ancestor_id``, ``depth``) of each unmarked node that has one.

    ``nodes`` has a unique ``id``, ``parent_id`` and ``is_marked``. Uses pointer jumping: each iteration
    doubles the distance covered by every unresolved path. Paths ending at a null or unknown parent
    are dropped. Depths are contiguous, so the loop can stop once an iteration resolves no path: the
    remaining ones lead to a dead end or a cycle.
    """
    # A marked node is its own nearest marked ancestor, at depth 0.
    is_marked = F.col("is_marked")
    paths = nodes.select(
        "id",
        F.when(is_marked, F.col("id"))
        .otherwise(F.col("parent_id"))
        .alias("ancestor_id"),
        F.when(is_marked, 0).otherwise(1).cast("long").alias("depth"),
        F.when(is_marked, 0).alias("settled_in"),
    )
    paths = materialize(paths.filter(F.col("ancestor_id").isNotNull()), "chains")
    is_unresolved = F.col("settled_in").isNull()
    for iteration in count(1):
        next_hops = paths.toDF(
            "ancestor_id", "next_id", "next_depth", "next_settled_in"
        )
        extended = paths.filter(is_unresolved).join(next_hops, "ancestor_id")
        extended = extended.select(
            "id",
            F.col("next_id").alias("ancestor_id"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.when(F.col("next_settled_in").isNotNull(), iteration).alias("settled_in"),
        )
        paths = materialize(
            paths.filter(~is_unresolved).unionByName(extended).hint("rebalance"),
            "chains",
        )
        if paths.filter(F.col("settled_in") == iteration).isEmpty():
            break
    return paths.filter(F.col("settled_in") > 0).select("id", "ancestor_id", "depth")
