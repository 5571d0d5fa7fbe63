"""Exact HDBSCAN (Campello, Moulavi and Sander, 2013) as one global clustering on Spark.

The algorithm computes core distances, builds the minimum spanning tree and its single-linkage hierarchy, condenses
the hierarchy, and selects the most stable clusters. Edges of equal weight are removed together, so the result depends
neither on the partitioning nor on which of several minimum spanning trees was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from rollgap.functions.geometry import z_order
from rollgap.operators.cluster_selection import select_stable_clusters
from rollgap.operators.components import (
    connected_components,
    find_forest_roots,
    relabel,
)
from rollgap.operators.dendrogram import single_linkage
from rollgap.operators.nearest import dedupe_points, with_site_core_distances
from rollgap.operators.skew import skew_join
from rollgap.operators.spanning_tree import build_site_mst
from rollgap.operators.tile_search import MAX_SITES_PER_TILE
from rollgap.runtime import TASK_ROWS, materialize, materialize_with_metrics

NOISE_LABEL = -1

# Lower bound on edge weights, which keeps the density of coincident points finite.
_MIN_EDGE_WEIGHT = "1e-12"

_EXTENT_EXPRS = {
    "x0": "min(x)",
    "y0": "min(y)",
    "span": "greatest(max(x) - min(x), max(y) - min(y))",
}


def _renumber_by_z_order(
    sites: DataFrame, x0: float, y0: float, span: float
) -> DataFrame:
    """Reassign site ids along a Z-order curve, so that most edges stay within one id range."""
    keyed = sites.drop("id").withColumn(
        "z", z_order(col("x"), col("y"), x0, y0, span or 1.0)
    )
    ordered = keyed.repartitionByRange("z", "x", "y").sortWithinPartitions(
        "z", "x", "y"
    )
    return materialize(
        ordered.drop("z").withColumn("id", monotonically_increasing_id())
    )


def _condense_tree(
    nodes: DataFrame, min_size: int, n_nodes: int, task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Condense the hierarchy, returning the cluster membership of each leaf and the non-root clusters.

    A cluster is identified by the node at which it first appears. It has a ``parent``, a ``size`` and a ``stability``.
    """
    large_nodes = nodes.filter(f"size >= {min_size}")
    # Nested merges at the same level collapse into one, identified by the last of them.
    ties = large_nodes.filter("level = parent_level").selectExpr(
        "node AS src", "parent AS dst"
    )
    children = relabel(
        large_nodes.filter("level < parent_level"),
        connected_components(ties, n_nodes, task_rows),
        "parent",
    )
    splits = children.groupBy("parent").count().filter("count > 1")
    cluster_roots = materialize(
        skew_join(children, splits, ["parent"], "left_semi").select(
            "node", "parent", "size"
        )
    )

    # All other nodes inherit their parent's cluster.
    parent_links = nodes.join(cluster_roots, "node", "left_anti").selectExpr(
        "node AS src", "parent AS dst"
    )
    members = find_forest_roots(parent_links, n_nodes, task_rows)
    nodes_by_cluster = relabel(large_nodes, members, "node").groupBy("node")
    stabilities = nodes_by_cluster.agg(
        expr("sum(size * (1 / level - 1 / parent_level)) AS stability")
    )
    clusters = relabel(cluster_roots, members.filter("node < 0"), "parent").join(
        stabilities, "node"
    )
    return members.filter("node >= 0"), clusters.withColumnRenamed("node", "cluster")


def cluster_points(
    points: DataFrame,
    id_col: str,
    x: str,
    y: str,
    min_cluster_size: int = 10,
    min_samples: int | None = None,
    tile_sites: int = MAX_SITES_PER_TILE,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``hdb_labels``: the minimum id in the row's cluster, or -1 for noise and for rows without coordinates.

    Distance is Euclidean. A row's core distance is the distance to its ``min_samples``-th nearest neighbour, counting
    itself. ``min_samples`` defaults to ``min_cluster_size``. The root cluster is never selected.
    """
    min_samples = min_samples or min_cluster_size
    deduped = dedupe_points(points, id_col, x, y).selectExpr(
        "x", "y", "weight", "id AS lowest_id", "monotonically_increasing_id() AS id"
    )
    sites, metrics = materialize_with_metrics(
        deduped, {"n_sites": "count(*)", "n_points": "sum(weight)", **_EXTENT_EXPRS}
    )
    if metrics["n_sites"] < 2 or metrics["n_points"] < max(
        2 * min_cluster_size, min_samples
    ):
        return points.withColumn("hdb_labels", lit(NOISE_LABEL).cast("long"))

    sites = _renumber_by_z_order(
        with_site_core_distances(sites, min_samples, tile_sites),
        *map(metrics.get, _EXTENT_EXPRS),
    )
    # A site's own level matters only if it has enough points to form a cluster by itself.
    leaf_level = f"greatest(if(weight >= {min_cluster_size}, core, 0), {_MIN_EDGE_WEIGHT}) AS level"
    leaves = sites.selectExpr("id AS node", "weight AS size", leaf_level)
    mst = build_site_mst(sites, tile_sites, task_rows).selectExpr(
        "a", "b", f"greatest(weight, {_MIN_EDGE_WEIGHT}) AS level"
    )
    nodes = materialize(single_linkage(leaves, mst, metrics["n_sites"], task_rows))
    members, clusters = _condense_tree(
        nodes, min_cluster_size, 2 * metrics["n_sites"], task_rows
    )

    site_clusters = relabel(
        sites.selectExpr("x", "y", "lowest_id", "id AS cluster"), members, "cluster"
    )
    selected_clusters = select_stable_clusters(clusters, metrics["n_points"], task_rows)
    clustered_sites = materialize(
        skew_join(site_clusters, selected_clusters, ["cluster"])
    )
    cluster_labels = clustered_sites.groupBy("winner").agg(
        F.min("lowest_id").alias("hdb_labels")
    )
    labels = skew_join(clustered_sites, cluster_labels, ["winner"]).selectExpr(
        f"x AS {x}", f"y AS {y}", "hdb_labels"
    )
    return (
        points.join(labels, [x, y], "left")
        .fillna(NOISE_LABEL, ["hdb_labels"])
        .select(*points.columns, "hdb_labels")
    )
