import numpy as np
import pytest

from rollgap.operators import dendrogram
from tests.tables import make_df, collect_sorted

N = 400


def build_chain_hierarchy(spark, node_ids, task_rows):
    """Return the single-linkage hierarchy of a chain of ten-leaf clusters, ignoring merge node IDs."""
    levels = np.random.default_rng(1).random(N) + 1 + (np.arange(N) % 10 == 9)
    tree = make_df(
        spark,
        "a long, b long, level double",
        list(zip(node_ids[:-1], node_ids[1:], levels)),
    )
    leaves = spark.range(N).selectExpr(
        "id AS node", "1 + id % 3 AS size", "0.5D AS level"
    )
    rows = collect_sorted(dendrogram.single_linkage(leaves, tree, N, task_rows))
    assert (
        all(parent < node for node, _, _, parent, _ in rows)
        and len({row[0] for row in rows}) == 2 * N - 2
    )
    return sorted(
        (max(node, -1), size, level, parent_level)
        for node, size, level, _, parent_level in rows
    )


@pytest.mark.parametrize(
    ("numbers", "n_passes"),
    [(np.arange(N), 0), (np.random.default_rng(2).permutation(N), 1)],
)
def test_sequential_ids_merge_within_ranges_and_permuted_ids_in_bands(
    spark, monkeypatch, numbers, n_passes
):
    calls, original_after = [], dendrogram._after
    monkeypatch.setattr(
        dendrogram, "_after", lambda *args: calls.append(args) or original_after(*args)
    )
    assert build_chain_hierarchy(spark, numbers, 250) == build_chain_hierarchy(
        spark, numbers, 10 * N
    )
    assert len(calls) == n_passes
