"""Test star-contraction connected components against a set-union reference implementation."""

import random
from itertools import pairwise

import pytest

from tallyloom.llm.components import connected_components
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import reference_components
from tests.support import assert_rows


def assert_components(spark, edges):
    result_df = connected_components(
        from_rows(spark, [*edges, (None, 3), (7, 7)], "a long, b long")
    )
    expected = reference_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert_rows(
        result_df, [(id_, root) for id_, root in expected.items() if id_ != root]
    )


def test_long_path_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 60)
    random_edges = [tuple(rng.sample(range(100, 200), 2)) for _ in range(50)]
    assert_components(
        spark, [*pairwise(path), *random_edges, *random_edges, (-(2**63), 2**63 - 1)]
    )


@pytest.mark.usefixtures("tight_limits")
def test_star_graph_with_largest_id_as_hub(spark):
    assert_components(spark, [(999, leaf) for leaf in range(150)])
