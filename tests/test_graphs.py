"""Tests that compare graph traversals of arbitrary depth with pure Python reference implementations."""

import random
from collections import Counter

from changequay.operators.graphs import (
    group_by_shared_items,
    find_nearest_marked_ancestors,
)
from changequay.plans.replicas import independent_replay_groups
from tests.helpers import bag, make_df, sql_rows


def expected_connected_components(memberships) -> list[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    labels = {node: node for node, _ in memberships}
    while True:
        item_labels = {}
        for node, item in memberships:
            item_labels[item] = min(item_labels.get(item, labels[node]), labels[node])
        updates = {
            node: item_labels[item]
            for node, item in memberships
            if item_labels[item] < labels[node]
        }
        if not updates:
            sizes = Counter(labels.values())
            return [(node, label, sizes[label]) for node, label in labels.items()]
        labels |= updates


def test_connected_components_handle_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    chain = [(node, f"chain {node + step}") for node in range(300) for step in (0, 1)]
    hub = [(node, "hub") for node in range(1_000, 1_500)]
    bulk = [(1_000, f"bulk {n}") for n in range(500)] + [
        (3_000 + n, f"bulk {n}") for n in range(0, 600, 7)
    ]
    random_edges = [
        (rng.randrange(1_490, 2_000), f"item {rng.randrange(600)}") for _ in range(600)
    ]
    memberships = chain + hub + hub[:9] + bulk + random_edges + [(-1, "alone")]
    actual_df = group_by_shared_items(
        make_df(spark, memberships, "node long, item string")
    )
    assert bag(actual_df) == bag(expected_connected_components(memberships))


def test_empty_memberships_return_no_groups(spark):
    assert group_by_shared_items(make_df(spark, [], "node long, item string")).isEmpty()


def test_transactions_on_same_row_share_replay_group(spark, odd_tables):
    query = "SELECT topic, tx_id, tableName, id FROM registered_changes WHERE id IS NOT NULL AND tx_id IS NOT NULL"
    memberships = [(row[:2], row[2:]) for row in sql_rows(odd_tables, query)]
    expected = [
        (*node, *label, size)
        for node, label, size in expected_connected_components(memberships)
    ]
    assert bag(independent_replay_groups(spark, odd_tables)) == bag(expected)


def test_finds_nearest_marked_ancestor_and_omits_nodes_without_one(spark):
    rng = random.Random(11)
    parents = {node: node - 1 for node in range(100)}
    parents |= {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
        204: 204,
        205: None,
        206: 205,
        207: 999,
    }
    parents |= {
        node: rng.choice([50, rng.randrange(300, 600)]) for node in range(300, 600)
    }
    marked = {0, 70, *rng.sample(range(300, 600), 10)}

    expected = []
    for start in parents.keys() - marked:
        path = [start]
        while (
            path[-1] in parents and path[-1] not in marked and len(path) <= len(parents)
        ):
            path.append(parents[path[-1]])
        if path[-1] in marked:
            expected.append((start, path[-1], len(path) - 1))

    rows = [(node, parent, node in marked) for node, parent in parents.items()]
    nodes_df = make_df(spark, rows, "id long, parent_id long, is_marked boolean")
    assert bag(find_nearest_marked_ancestors(nodes_df)) == bag(expected)
