"""Tests for chain traversal and connected components against naive reference implementations."""

import random
from itertools import pairwise

from tests.helpers import to_multiset
from tradelens.operators.graph import connected_components, find_terminal_nodes


def traverse_chain(successors, node):
    current, hops = node, 0
    while current in successors and hops <= len(successors):
        current, hops = successors[current], hops + 1
    return (node, None, None) if current in successors else (node, current, hops)


def test_terminal_nodes_match_sequential_traversal(spark):
    rng = random.Random(6)
    successors = {node: rng.randrange(330) for node in range(300)}
    successors |= dict(pairwise(range(1000, 1300)))
    successors |= dict(pairwise([*range(2000, 2064), 2000])) | {2100: 2010, -1: -1}
    result_df = find_terminal_nodes(
        spark.createDataFrame(list(successors.items()), "a bigint, b bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        traverse_chain(successors, node) for node in successors
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges += pairwise(rng.sample(range(1000, 1060), 60))
    edges += [(2999, leaf) for leaf in range(2000, 2040)] + [(-5, -5)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert to_multiset(result_df) == to_multiset(
        (node, label) for node, label in labels.items() if node != label
    )
