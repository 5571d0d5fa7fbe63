from itertools import combinations

import numpy as np
import pytest

from rollgap.operators import cluster_stats, spanning_tree, tile_search
from rollgap.operators.clustering import cluster_points
from rollgap.operators.hulls import convex_hulls
from rollgap.operators.spanning_tree import (
    minimum_spanning_forest,
    build_reachability_mst,
)
from rollgap.operators.turfs import split_into_turfs
from rollgap.runtime import TASK_ROWS
from tests import brute_force
from tests.brute_force import generate_clustered_points
from tests.tables import make_df, make_points_df, collect_sorted

RNG = np.random.default_rng(4)
CLUSTERED_POINTS = np.concatenate(
    [
        generate_clustered_points(7, 14, 70, 80),
        np.tile([(3.0, 3.0)], (12, 1)),
        np.tile([(900.0, 4.0)], (4, 1)),
    ]
)

# Integer coordinates make most edge weights tie, and collinear points leave most search cones empty.
BLOCKS = [
    RNG.integers(0, 8, (33, 2)) + (10 * x, 10 * y) for x in range(4) for y in range(4)
]
TIED_POINTS = np.concatenate(
    [*BLOCKS, [(40, step * step % 211) for step in range(90)]]
).astype(float)

# Small enough to force multiple tiles, graph ranges, bands and tiers.
DISTRIBUTED_LIMITS = {"tile_sites": 32, "task_rows": 150}


def compute_cluster_labels(spark, xy, *sizes, **limits):
    labelled = cluster_points(
        make_points_df(spark, xy, first_id=100), "id", "x", "y", *sizes, **limits
    )
    return [label for _, label in collect_sorted(labelled, "id", "hdb_labels")]


@pytest.mark.parametrize(
    ("xy", "limits"),
    [(CLUSTERED_POINTS, {}), (TIED_POINTS, {"tile_sites": 32, "task_rows": 600})],
)
def test_mst_weight_matches_complete_graph_mst(spark, xy, limits):
    edges = collect_sorted(
        build_reachability_mst(make_points_df(spark, xy), "id", "x", "y", 5, **limits)
    )
    brute_force.assert_reachability_tree(edges, xy, 5)


@pytest.mark.parametrize(
    ("xy", "sizes", "limits"),
    [
        (CLUSTERED_POINTS, (10,), {}),
        (TIED_POINTS, (5,), {}),
        (TIED_POINTS, (8, 2), DISTRIBUTED_LIMITS),
        (CLUSTERED_POINTS, (4,), DISTRIBUTED_LIMITS),
    ],
)
def test_labels_match_brute_force_hdbscan(spark, xy, sizes, limits):
    expected = brute_force.hdbscan(xy, range(100, 100 + len(xy)), *sizes)
    assert len(set(expected)) > 5
    assert compute_cluster_labels(spark, xy, *sizes, **limits) == expected


def test_labels_are_correct_when_input_exceeds_task_row_limit(spark):
    # Each village is one cluster: a full 11x11 lattice, too uniform to split and well separated from the others.
    homes = spark.range(1700 * 121).selectExpr("id", "id div 121 AS village")
    x = "double(village % 40 * 99 + id % 11) AS x"
    y = "double(village div 40 * 70 + id div 11 % 11) AS y"
    labelled = cluster_points(homes.selectExpr("*", x, y), "id", "x", "y", 10)
    assert (
        labelled.where("hdb_labels = village * 121").count() == 1700 * 121 > TASK_ROWS
    )


def test_spanning_forest_contracts_graph_too_dense_for_any_range(spark):
    weights = RNG.permutation(24 * 23 // 2).astype(float)
    edges = [
        (a, b, a, b, weight)
        for (a, b), weight in zip(combinations(range(24), 2), weights)
    ]
    graph, visited, tree = (
        make_df(spark, "src long, dst long, a long, b long, weight double", edges),
        {0},
        [],
    )
    while len(visited) < 24:
        *_, a, b, weight = min(
            (edge for edge in edges if len(visited & set(edge[:2])) == 1),
            key=lambda edge: edge[4],
        )
        visited |= {a, b}
        tree.append((a, b, weight))
    assert collect_sorted(minimum_spanning_forest(graph, task_rows=16)) == sorted(tree)


def test_two_groups_of_coincident_points_form_two_clusters(spark):
    assert (
        compute_cluster_labels(spark, [(0, 0)] * 10 + [(1, 1)] * 10, 10)
        == [100] * 10 + [110] * 10
    )


@pytest.mark.parametrize(
    "xy", [[], CLUSTERED_POINTS[:19], [(1, 1)] * 30, [(step, 0) for step in range(30)]]
)
def test_root_cluster_is_never_selected(spark, xy):
    assert compute_cluster_labels(spark, xy, 10) == [-1] * len(xy)


def test_mst_is_empty_with_too_few_points(spark):
    assert build_reachability_mst(
        make_points_df(spark, [(0, 0)] * 2 + [(1, 1)] * 7), "id", "x", "y", 10
    ).isEmpty()


def make_labelled_df(spark, sizes, n_noise=0):
    return make_df(
        spark,
        "hdb_labels long",
        [
            (label,)
            for label, size in [*enumerate(sizes), (-1, n_noise)]
            for _ in range(size)
        ],
    )


def test_summary_counts_noise_as_label_but_not_as_cluster(spark):
    assert cluster_stats.summarize_cluster_sizes(
        make_labelled_df(spark, [10, 20, 90], 7), 80
    ).first() == pytest.approx((4, 7, 90, 1, 40, 35.590261))
    assert cluster_stats.summarize_cluster_sizes(
        make_labelled_df(spark, [], 3), 80
    ).first() == (1, 3, None, 0, None, None)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([], []),
        ([12, 12], [(0, 11.5, 12.5, 2)]),
        (
            [10, 10, 10, 10, 22],
            [(0, 10, 13, 4), (1, 13, 16, 0), (2, 16, 19, 0), (3, 19, 22, 1)],
        ),
        (
            [10, 10, 10, 11, 11, 12, 12, 20],
            [
                (0, 10, 12, 5),
                (1, 12, 14, 2),
                (2, 14, 16, 0),
                (3, 16, 18, 0),
                (4, 18, 20, 1),
            ],
        ),
    ],
)
def test_histogram_bins(spark, sizes, expected):
    assert (
        collect_sorted(
            cluster_stats.size_histogram(
                cluster_stats.cluster_sizes(make_labelled_df(spark, sizes, 2))
            )
        )
        == expected
    )


def test_convex_hulls_exclude_collinear_and_duplicate_points(spark):
    groups = {
        1: [(x, y) for x in range(40) for y in range(40)],
        2: [(3, 3), (1, 1), (2, 2)],
        3: [(5, 5)] * 3,
    }
    rows = [
        (key, float(x), float(y)) for key, points in groups.items() for x, y in points
    ]
    hulls = convex_hulls(
        make_df(spark, "key long, lon double, lat double", rows).repartition(5),
        "key",
        "lon",
        "lat",
    )
    assert collect_sorted(hulls) == [
        (1, [(0, 0), (39, 0), (39, 39), (0, 39)]),
        (2, [(1, 1), (3, 3)]),
        (3, [(5, 5)]),
    ]


@pytest.mark.parametrize("block_turfs", [12, 200])
def test_turf_assignments_converge(spark, block_turfs):
    groups = {
        "town": CLUSTERED_POINTS[:400] * 10,
        "tower": [(0, 0)] * 90 + [(9, 9)],
        "farm": [(1, 1)],
    }
    rows = [(group, float(x), float(y)) for group, xy in groups.items() for x, y in xy]
    points = make_df(
        spark,
        "id long, grp string, x double, y double",
        [(n, *row) for n, row in enumerate(rows)],
    )
    homes = split_into_turfs(points, "grp", "id", 20, block_turfs).toPandas()
    assert sorted(homes.id) == list(range(len(rows)))
    for _, group in homes.groupby("grp"):
        brute_force.assert_converged_turfs(group, 20)


def test_most_cycles_are_removed_before_edges_are_shuffled(spark, monkeypatch):
    sites = make_points_df(spark, np.random.default_rng(0).random((500, 2))).selectExpr(
        "*", "1L AS weight", "0D AS core"
    )
    monkeypatch.setattr(
        spanning_tree, "minimum_spanning_forest", lambda edges, task_rows: edges
    )
    assert 499 <= spanning_tree.build_site_mst(sites).count() < 1000


def test_tile_checkpoints_only_spanning_forest_edges(spark, monkeypatch):
    sites = make_points_df(spark, np.random.default_rng(0).random((500, 2))).selectExpr(
        "*", "1L AS weight", "0D AS core"
    )
    checkpointed = []
    checkpoint = tile_search.checkpoint
    monkeypatch.setattr(
        tile_search,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    assert spanning_tree.build_site_mst(sites).count() == 499
    assert [df.count() for df in checkpointed] == [499]
