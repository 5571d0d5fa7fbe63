"""Excess-of-mass cluster selection for a cluster tree of arbitrary depth.

Bottom-up, a cluster replaces its selected descendants if its stability is at least the sum of theirs. To parallelize
this, clusters are bucketed into *tiers* by size (Reid-Miller, Miller and Modugno, 1993). The lowest tier forms small,
complete *subtrees*. The other tiers form the *trunk*, where a cluster has at most one child in its own tier, so they
decompose into paths, about two per ``tier_size`` points. The ``part`` column identifies a subtree or a path.
"""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from rollgap.operators.components import connected_components, relabel
from rollgap.runtime import TASK_ROWS, materialize

_SELECTION_SCHEMA = "cluster long, best double, winner long"


def _select_in_forest(clusters: pd.DataFrame) -> pd.DataFrame:
    """Return the ``best`` total stability in each cluster's subtree, and the cluster's ``winner``.

    A cluster is selected if its stability is at least ``aside`` plus the sum of its children's ``best``. The winner
    is the ``pick`` of the highest selected ancestor, including the cluster itself.
    """
    rows = list(clusters.sort_values(["size", "cluster"]).itertuples())
    child_stability, winners = defaultdict(float), {}
    for row in rows:
        child_stability[row.cluster] += row.aside
        child_stability[row.parent] += max(row.stability, child_stability[row.cluster])
    for row in reversed(rows):
        if row.parent in winners or row.stability >= child_stability[row.cluster]:
            winners[row.cluster] = winners.get(row.parent, row.pick)
    return pd.DataFrame(
        {
            "cluster": [row.cluster for row in rows],
            "best": [max(row.stability, child_stability[row.cluster]) for row in rows],
            "winner": pd.array([winners.get(row.cluster) for row in rows], "Int64"),
        }
    )


def _select_in_subtrees(subtrees: DataFrame, n_buckets: int) -> DataFrame:
    """Run ``_select_in_forest`` on each subtree independently, hashing whole subtrees into ``n_buckets`` groups."""
    bucketed = subtrees.withColumns(
        {
            "aside": lit(0.0),
            "pick": col("cluster"),
            "share": pmod(xxhash64("part"), lit(n_buckets)),
        }
    )
    return bucketed.groupBy("share").applyInPandas(_select_in_forest, _SELECTION_SCHEMA)


def _select_in_trunk(trunk: DataFrame) -> DataFrame:
    """Select clusters in the trunk, where ``aside`` is the total best stability of the subtrees attached to each.

    Each path is contracted to one cluster, whose stability is the maximum over the path of a cluster's own stability
    plus that of the subtrees attached above it.
    """
    ancestor_window = (
        Window.partitionBy("part")
        .orderBy(desc("size"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scored = trunk.withColumn(
        "offer",
        col("stability") + coalesce(F.sum("aside").over(ancestor_window), lit(0.0)),
    )
    paths = scored.groupBy("part").agg(
        max_by("parent_part", "size").alias("parent"),
        F.max("size").alias("size"),
        F.max("offer").alias("stability"),
        max_by("cluster", struct("offer", "size")).alias("pick"),
        F.sum("aside").alias("aside"),
    )
    selected = (
        paths.withColumnRenamed("part", "cluster")
        .groupBy()
        .applyInPandas(_select_in_forest, _SELECTION_SCHEMA)
    )
    # Exclude the selected cluster's ancestors on its own path, which have lower ids.
    members = trunk.join(
        selected.selectExpr("cluster AS part", "winner"), "part"
    ).where("winner <= cluster")
    return members.select("cluster", "winner")


def _with_tree_partitions(
    clusters: DataFrame, tier_size: int, task_rows: int
) -> DataFrame:
    """Add ``tier``, ``part`` and ``parent_part``. A part is identified by its topmost cluster."""
    tiered = materialize(clusters.withColumn("tier", expr(f"size DIV {tier_size}")))
    same_tier = tiered.join(
        tiered.selectExpr("cluster AS parent", "tier"), ["parent", "tier"], "left_semi"
    )
    parts = connected_components(
        same_tier.selectExpr("cluster AS src", "parent AS dst"), task_rows=task_rows
    )
    return relabel(
        tiered.selectExpr("*", "cluster AS part", "parent AS parent_part"),
        parts,
        "part",
        "parent_part",
    )


def select_stable_clusters(
    clusters: DataFrame, n_points: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Map each selected ``cluster`` and each of its descendants to the selected cluster's id, ``winner``.

    Each input cluster has a ``size``, a ``stability`` and a ``parent`` with a lower id. The input excludes the root.
    """
    if n_points <= task_rows:
        return (
            _select_in_subtrees(clusters.withColumn("part", col("cluster")), 1)
            .drop("best")
            .dropna()
        )

    # All paths are processed in one task, so grow the tiers on very large inputs to keep the path count near tier_size.
    tier_size = max(task_rows, int(n_points**0.5))
    partitioned = materialize(_with_tree_partitions(clusters, tier_size, task_rows))
    subtrees = partitioned.where("tier = 0")
    trunk = partitioned.where("tier > 0")
    subtrees = materialize(
        subtrees.join(_select_in_subtrees(subtrees, n_points // tier_size), "cluster")
    )
    subtree_roots = subtrees.where("cluster = part").selectExpr(
        "part", "parent AS cluster", "best"
    )

    subtree_stability = subtree_roots.groupBy("cluster").agg(
        F.sum("best").alias("aside")
    )
    trunk_winners = materialize(
        _select_in_trunk(
            trunk.join(subtree_stability, "cluster", "left").fillna(0.0, ["aside"])
        )
    )

    overrides = subtree_roots.join(trunk_winners, "cluster").selectExpr(
        "part", "winner AS ancestor"
    )
    subtree_winners = subtrees.join(overrides, "part", "left").selectExpr(
        "cluster", "coalesce(ancestor, winner) AS winner"
    )
    return trunk_winners.unionByName(subtree_winners.dropna())
