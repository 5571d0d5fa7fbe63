"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from difflib import SequenceMatcher
from fractions import Fraction
from itertools import pairwise

import numpy as np


def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt((a[:, None, 0] - b[:, 0]) ** 2 + (a[:, None, 1] - b[:, 1]) ** 2)


def locate_point(point, polygons) -> str:
    """Run a point-in-polygon test in exact arithmetic and return ``inside``, ``border`` or ``outside``."""
    x, y = map(Fraction, point)
    inside = False
    for ring in (ring for polygon in polygons for ring in polygon):
        for (x1, y1), (x2, y2) in pairwise(
            [tuple(map(Fraction, vertex)) for vertex in ring]
        ):
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and (x - x1) * (x - x2) + (
                y - y1
            ) * (y - y2) <= 0:
                return "border"
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return "inside" if inside else "outside"


def connected_components(nodes, edges) -> list[set]:
    neighbours = defaultdict(list)
    unvisited = set(nodes)
    components = []
    for a, b, *_ in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component += discovered
        components.append(set(component))
    return components


def min_node_by_component(nodes, edges) -> dict:
    return {
        node: min_node
        for component in connected_components(nodes, edges)
        for min_node in [min(component)]
        for node in component
    }


def core_distances(points: np.ndarray, k: int) -> np.ndarray:
    return np.array(
        [
            np.partition(pairwise_distances(points[[i]], points)[0], k - 1)[k - 1]
            for i in range(len(points))
        ]
    )


def reachability_tree(points: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Build the minimum spanning tree of the complete mutual reachability graph with Prim's algorithm."""
    core_dists = core_distances(points, k)
    edges = []
    current = 0
    min_weights = np.full(len(points), np.inf)
    parents = np.zeros(len(points), int)
    unvisited = np.ones(len(points), bool)
    for _ in range(len(points) - 1):
        unvisited[current] = False
        weights = np.maximum(
            pairwise_distances(points[[current]], points)[0],
            np.maximum(core_dists, core_dists[current]),
        )
        parents[weights < min_weights] = current
        min_weights = np.where(unvisited, np.minimum(min_weights, weights), np.inf)
        current = int(min_weights.argmin())
        edges.append((int(parents[current]), current, float(min_weights[current])))
    return edges


def assert_reachability_tree(
    edges: list[tuple[int, int, float]], points: np.ndarray, k: int
) -> None:
    a, b, weights = map(np.array, zip(*edges))
    core_dists = core_distances(points, k)
    assert (a < b).all() and len(connected_components(range(len(points)), edges)) == 1
    np.testing.assert_allclose(
        weights,
        np.maximum(
            np.hypot(*(points[a] - points[b]).T),
            np.maximum(core_dists[a], core_dists[b]),
        ),
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        sorted(weights),
        sorted(edge[2] for edge in reachability_tree(points, k)),
        rtol=1e-12,
    )


def hdbscan(
    points: np.ndarray, ids, min_cluster_size: int, min_samples: int | None = None
) -> list[int]:
    """Compute HDBSCAN labels from the definition, removing MST edges by descending weight and tied edges together."""

    def select_clusters(
        members: set, edges: list, birth_lambda: float
    ) -> tuple[float, list[set]]:
        active, stability, children = members, 0.0, []
        while active:
            max_weight = max(weight for _, _, weight in edges)
            edges = [edge for edge in edges if edge[2] < max_weight]
            subclusters = [
                component
                for component in connected_components(active, edges)
                if len(component) >= min_cluster_size
            ]
            remaining = subclusters[0] if len(subclusters) == 1 else set()
            stability += (len(active) - len(remaining)) * (
                1 / max_weight - birth_lambda
            )
            if len(subclusters) > 1:
                children = [
                    select_clusters(
                        component,
                        [edge for edge in edges if edge[0] in component],
                        1 / max_weight,
                    )
                    for component in subclusters
                ]
            active, edges = remaining, [edge for edge in edges if edge[0] in remaining]
        subtree_stability = sum(child_stability for child_stability, _ in children)
        if birth_lambda and stability >= subtree_stability:
            return stability, [members]
        return subtree_stability, [
            cluster for _, selected in children for cluster in selected
        ]

    mst = [
        (a, b, max(weight, 1e-12))
        for a, b, weight in reachability_tree(points, min_samples or min_cluster_size)
    ]
    labels = np.full(len(points), -1)
    for cluster in select_clusters(set(range(len(points))), mst, 0.0)[1]:
        labels[list(cluster)] = min(ids[i] for i in cluster)
    return labels.tolist()


def assert_converged_turfs(homes, turf_size: int) -> None:
    """Assert that one group's turfs have converged. ``homes`` is a pandas DataFrame with id, x, y and turf columns."""
    n_turfs = min(-(-len(homes) // turf_size), len(homes[["x", "y"]].drop_duplicates()))
    turfs = homes.groupby("turf_no")
    centroids = turfs[["centre_x", "centre_y"]].first().to_numpy()
    assert set(homes.n_turfs) == {n_turfs} and list(turfs.groups) == list(
        range(n_turfs)
    )
    assert turfs.id.min().is_monotonic_increasing
    np.testing.assert_allclose(centroids, turfs[["x", "y"]].mean(), atol=1e-4, rtol=0)
    distances = pairwise_distances(homes[["x", "y"]].to_numpy(), centroids)
    assert (
        distances[np.arange(len(homes)), homes.turf_no] - distances.min(axis=1)
    ).max() <= 1


def generate_clustered_points(
    seed: int, n_clusters: int, max_cluster_size: int, n_noise: int
) -> np.ndarray:
    """Generate Gaussian clusters of widely varying density, plus uniformly distributed noise points."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(
            rng.uniform(0, 1000, 2),
            10 ** rng.uniform(0, 1.7),
            (rng.integers(3, max_cluster_size), 2),
        )
        for _ in range(n_clusters)
    ]
    return rng.permutation(
        np.concatenate([*clusters, rng.uniform(-500, 1500, (n_noise, 2))])
    )
