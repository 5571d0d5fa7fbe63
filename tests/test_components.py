import numpy as np
import pytest

from rollgap.operators.components import connected_components, find_forest_roots
from tests.brute_force import min_node_by_component
from tests.tables import make_df, collect_sorted


@pytest.mark.parametrize("task_rows", [400, 100_000])
def test_connected_components_of_path_star_and_random_graphs(spark, task_rows):
    rng = np.random.default_rng(2)
    shuffled = rng.permutation(600) + 1000
    edges = [
        *((node, node + 1) for node in range(-300, 300)),
        *zip(shuffled[:-1].tolist(), shuffled[1:].tolist()),
        *((2**62, leaf) for leaf in range(2000, 2900)),
        *((a, b) for a, b in rng.integers(3000, 3800, (500, 2)).tolist() if a != b),
    ]
    edges_df = make_df(spark, "src long, dst long", [*edges, *edges[:20], (9999, 9999)])
    expected = min_node_by_component({node for edge in edges for node in edge}, edges)
    labels = connected_components(edges_df, task_rows=task_rows)
    assert collect_sorted(labels) == sorted(expected.items())
    # A size estimate that compounded across iterations would soon make query planning the bottleneck.
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**7


def test_no_edges(spark):
    assert connected_components(make_df(spark, "src long, dst long", [])).isEmpty()


def test_roots_are_found_across_ranges(spark):
    rng = np.random.default_rng(3)
    edges = [
        (node, node - 3 * int(rng.integers(1, 20)))
        for node in range(-500, 500)
        if node % 97
    ]
    roots = min_node_by_component({node for edge in edges for node in edge}, edges)
    result = find_forest_roots(
        make_df(spark, "src long, dst long", edges), len(edges), task_rows=200
    )
    assert collect_sorted(result) == [(node, roots[node]) for node, _ in edges]
