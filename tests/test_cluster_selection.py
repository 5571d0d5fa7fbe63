import random
from itertools import count

import pytest

from rollgap.operators.cluster_selection import select_stable_clusters
from tests.tables import make_df, collect_sorted


def add_random_subtree(parent, size, rng, cluster_ids, rows):
    """Append an unbalanced subtree in which each stability is near, or tied with, its descendants' best total.

    Return the best total stability, the cluster IDs, and a map to each selected cluster from itself and its descendants.
    """
    cluster = next(cluster_ids)
    descendant_stability = 0
    members = []
    selected = {}
    if size > 12:
        branch_size = rng.choice([2, 3, 5, size // 9 + 2, size // 2 - 2])
        for child_size in [size - branch_size - 3, branch_size, 2][
            : rng.choice([2, 2, 3])
        ]:
            child_best, child_members, child_selected = add_random_subtree(
                cluster, child_size, rng, cluster_ids, rows
            )
            descendant_stability = descendant_stability + child_best
            members = members + child_members
            selected = selected | child_selected
    stability = max(
        1,
        descendant_stability
        + rng.choices([-2, 0, 3], weights=[2 + size // 8, 1, 1])[0],
    )
    rows.append((cluster, parent, size, float(stability)))
    members.append(cluster)
    return (
        max(stability, descendant_stability),
        members,
        (
            dict.fromkeys(members, cluster)
            if stability >= descendant_stability
            else selected
        ),
    )


@pytest.mark.parametrize("task_rows", [10, 300, 100_000])
def test_selection_matches_recursive_reference(spark, task_rows):
    rng, cluster_ids, rows, expected = random.Random(6), count(-(2**60)), [], {}
    root = next(cluster_ids)
    for size in (5000, 2500, 1500, 700, 295, 5):
        expected |= add_random_subtree(root, size, rng, cluster_ids, rows)[2]
    selected_sizes = [
        size for cluster, _, size, _ in rows if expected.get(cluster) == cluster
    ]
    assert min(selected_sizes) < 10 and max(selected_sizes) > 300

    clusters = make_df(
        spark, "cluster long, parent long, size long, stability double", rows
    )
    assert collect_sorted(
        select_stable_clusters(clusters, 10_000, task_rows)
    ) == sorted(expected.items())
