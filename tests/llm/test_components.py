"""Tests that connected components do not depend on how edges are partitioned across tasks."""

import random

import pytest

from tests.helpers import to_multiset
from tests.llm.corpora import compute_reference_components
from tradelens.llm.components import find_connected_components


@pytest.mark.parametrize("links_per_task", [60, 1_000])
def test_matches_reference_on_paths_stars_and_self_loops(spark, links_per_task):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(-5, -5), *((2**62, -node) for node in range(20))]
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task
    )
    assert to_multiset(components_df) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
