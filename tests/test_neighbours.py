import math

import numpy as np
import pytest

from rollgap.operators import nearest, radius
from rollgap.operators.components import connected_components
from tests import brute_force
from tests.brute_force import (
    pairwise_distances,
    min_node_by_component,
    generate_clustered_points,
)
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import make_df, make_points_df, collect_sorted

LATTICE = np.array(
    [
        (6.0 * x - 40, 8.0 * y - 40)
        for x in range(12)
        for y in range(12)
        if (x * y) % 5 != 1
    ]
)
POINTS = np.concatenate(
    [
        generate_clustered_points(1, 10, 150, 60),
        LATTICE,
        np.tile([(500.0, 500.0)], (300, 1)),
    ]
)
OTHERS = np.concatenate(
    [
        generate_clustered_points(1, 6, 150, 0)[::2] + 3.0,
        generate_clustered_points(2, 3, 80, 20),
        LATTICE[::7],
        LATTICE[::7],
    ]
)


@pytest.mark.parametrize("cell_sites", [4, 1000])
def test_radius_flags_and_counts_match_brute_force(spark, cell_sites):
    points_df = make_points_df(spark, POINTS)
    others_df = make_points_df(spark, OTHERS)
    flags = collect_sorted(
        radius.flag_within_radius(points_df, "id", others_df, 10, "near", cell_sites),
        "id",
        "near",
    )
    assert flags == list(
        enumerate((pairwise_distances(POINTS, OTHERS) <= 10).any(axis=1))
    )
    counts = collect_sorted(
        radius.count_within_radius(points_df, 10, "n", cell_sites=cell_sites), "id", "n"
    )
    assert counts == list(
        enumerate((pairwise_distances(POINTS, POINTS) <= 10).sum(axis=1))
    )


def test_radius_is_inclusive_and_null_coordinates_never_match(spark):
    points_df = make_df(
        spark,
        "id long, x double, y double",
        [(0, 6.0, 8.0), (1, 6.0, 8.01), (2, None, None), (3, 0.0, 0.0)],
    )
    others_df = make_df(spark, "x double, y double", [(0.0, 0.0), (None, None)])
    assert collect_sorted(
        radius.flag_within_radius(points_df, "id", others_df, 10, "near"), "id", "near"
    ) == [(0, 1), (1, 0), (2, 0), (3, 1)]
    assert collect_sorted(
        radius.flag_within_radius(points_df, "id", others_df, 0, "near").filter(
            "near = 1"
        ),
        "id",
    ) == [(3,)]


@pytest.mark.parametrize("cell_sites", [3, 1000])
def test_radius_link_components_match_brute_force(spark, cell_sites):
    points_df = make_points_df(spark, POINTS).selectExpr("*", "id % 2 AS kind")
    components = dict(
        collect_sorted(
            connected_components(
                radius.link_within_radius(points_df, "id", 10, ["kind"], cell_sites)
            )
        )
    )
    edges = [
        (a, b)
        for a, b in np.argwhere(pairwise_distances(POINTS, POINTS) <= 10).tolist()
        if a % 2 == b % 2
    ]
    assert {
        node: components.get(node, node) for node in range(len(POINTS))
    } == min_node_by_component(range(len(POINTS)), edges)


def test_dbscan_clusters_only_core_points(spark):
    within_radius = pairwise_distances(POINTS, POINTS) <= 10
    is_core = within_radius.sum(axis=1) >= 7
    labels = min_node_by_component(
        np.flatnonzero(is_core).tolist(),
        np.argwhere(within_radius & is_core & is_core[:, None]).tolist(),
    )
    actual = collect_sorted(
        radius.cluster_dbscan(make_points_df(spark, POINTS), "id", 10, 7),
        "id",
        "cluster_id",
    )
    assert actual == [
        (point_id, labels.get(point_id, -1)) for point_id in range(len(POINTS))
    ]


@pytest.mark.parametrize(
    ("limit", "tile_sites"), [(math.inf, 16), (math.inf, 4096), (10, 50)]
)
def test_nearest_neighbour_matches_brute_force(spark, limit, tile_sites):
    others_df = make_points_df(spark, OTHERS).withColumnRenamed("id", "other")
    result_df = nearest.with_nearest_neighbour(
        make_points_df(spark, POINTS), "id", others_df, "other", limit, tile_sites
    )
    expected = [
        (
            (point_id, distances.argmin(), distances.min())
            if distances.min() <= limit
            else (point_id, None, None)
        )
        for point_id, distances in enumerate(pairwise_distances(POINTS, OTHERS))
    ]
    assert collect_sorted(result_df, "id", "other", "distance") == expected


def test_nearest_neighbour_is_null_without_candidates(spark):
    points_df = make_points_df(spark, [(1, 2)])
    empty_df = make_points_df(spark, [])
    assert collect_sorted(
        nearest.with_nearest_neighbour(
            points_df, "id", empty_df.toDF("other", "x", "y"), "other"
        )
    ) == [(0, 1, 2, None, None)]
    assert nearest.with_nearest_neighbour(
        empty_df, "id", empty_df.toDF("other", "x", "y"), "other"
    ).isEmpty()


@pytest.mark.parametrize("tile_sites", [8, 4096])
def test_core_distances_match_brute_force(spark, tile_sites):
    result_df = nearest.with_core_distances(
        make_points_df(spark, POINTS), "id", "x", "y", 10, tile_sites
    )
    assert collect_sorted(result_df, "id", "core_distance") == list(
        enumerate(brute_force.core_distances(POINTS, 10))
    )


def test_core_distance_is_null_with_too_few_points(spark):
    result_df = nearest.with_core_distances(
        make_points_df(spark, POINTS[:9]), "id", "x", "y", 10
    )
    assert collect_sorted(result_df, "core_distance") == [(None,)] * 9


@without_broadcasts
def test_points_are_replicated_to_fewer_than_two_cells_on_average(spark, either_join):
    xy = np.random.default_rng(0).uniform(0, 5000, (1000, 2))
    flagged_df = radius.flag_within_radius(
        make_points_df(spark, xy), "id", make_points_df(spark, xy + 7), 10, "near"
    )
    (probe_shuffle,) = find_shuffles_with_columns(flagged_df, "id", "cx")
    assert probe_shuffle.n_rows < 2 * len(xy) and collect_sorted(
        flagged_df, "near"
    ) == [(1,)] * len(xy)
