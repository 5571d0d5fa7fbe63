"""Exact minimum spanning tree (MST) of points under the mutual reachability distance.

The weight of a pair is the maximum of its distance and both core distances. Only each site's lightest edge in each
of eight cones is needed from the complete graph: any other edge in that cone is the heaviest side of a triangle
(Yao, 1982). The sparse graph is then contracted partition by partition until the remainder fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from rollgap.operators.components import (
    connected_components,
    find_root,
    range_partition_edges,
    canonicalize_edges,
    collect_partition_columns,
    relabel,
)
from rollgap.operators.nearest import dedupe_points, norm, with_site_core_distances
from rollgap.operators.ordering import first_per_key
from rollgap.operators.tile_search import MAX_SITES_PER_TILE, coalesce_batches, search
from rollgap.runtime import TASK_ROWS, materialize, materialize_with_count, union_all

# ``a`` < ``b`` are an edge's stable identifier; ``src`` and ``dst`` are the contracted nodes it currently connects.
_EDGE_SCHEMA = "src long, dst long, a long, b long, weight double"
_FILTERED_EDGE_SCHEMA = f"{_EDGE_SCHEMA}, certain boolean"

# A pass has stalled if more than this fraction of the edges remains.
_STALL_RATIO = 0.9


@dataclass(frozen=True)
class _ConeMinEdgeQuery:
    """Query for the minimum-weight edge within one 45-degree cone, breaking ties by distance."""

    along: str
    along_sign: int
    across_sign: int

    def assess(
        self, query_points: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def signed_offsets(axis: str, sign: int) -> list[np.ndarray]:
            low, high = (f"{axis}0", f"{axis}1")[::sign]
            return [
                sign * (boxes[name] - query_points[axis]) for name in (low, high, axis)
            ]

        # In these coordinates the cone is 0 <= v <= u, excluding its apex.
        u_low, u_high, u = signed_offsets(self.along, self.along_sign)
        v_low, v_high, v = signed_offsets(
            "y" if self.along == "x" else "x", self.across_sign
        )
        v_low = np.maximum(v_low, 0)
        box_intersects_cone = (v_high >= 0) & (u_high >= v_low) & (u_high > 0)
        lower_bound = np.maximum(
            norm(np.maximum(u_low, v_low), v_low), boxes["least_core"]
        )
        sample_in_cone = (v >= 0) & (u >= v) & (u > 0)
        upper_bound = np.maximum(
            norm(u, v), np.maximum(boxes["core"], query_points["core"])
        )
        return np.where(box_intersects_cone, lower_bound, np.inf), np.where(
            sample_in_cone, upper_bound, np.inf
        )

    def answer(self, query_points: np.ndarray, sites: np.ndarray) -> pa.RecordBatch:
        distance = norm(query_points["x"] - sites["x"], query_points["y"] - sites["y"])
        weight = np.maximum(distance, np.maximum(query_points["core"], sites["core"]))
        order = np.lexsort((sites["id"], distance, weight, query_points["slot"]))
        best_idx = order[np.unique(query_points["slot"][order], return_index=True)[1]]
        src = query_points["slot"][best_idx]
        dst = sites["slot"][best_idx]
        a, b = np.sort([query_points["id"][best_idx], sites["id"][best_idx]], axis=0)
        return pa.record_batch(
            {"src": src, "dst": dst, "a": a, "b": b, "weight": weight[best_idx]}
        )


_CONE_QUERIES = [_ConeMinEdgeQuery(*cone) for cone in product("xy", (1, -1), (1, -1))]


def _kruskal_partition(
    batches: Iterator[pa.RecordBatch], is_whole_graph: bool
) -> Iterator[pa.RecordBatch]:
    """Run Kruskal's algorithm on a range partition: drop edges that close a cycle and flag MST edges as ``certain``.

    An edge is certain if it is the lightest one leaving a component whose edges are all in this partition. That
    cannot be determined for nodes of other partitions, or for the first and last node of this one.
    """
    if not (edges := collect_partition_columns(batches)):
        return
    src = edges["src"].tolist()
    dst = edges["dst"].tolist()
    boundary_nodes = (
        set() if is_whole_graph else set(dst).difference(src) | {min(src), max(src)}
    )
    parents, forest_indices, is_certain = {}, [], []
    for edge_idx in np.lexsort((edges["b"], edges["a"], edges["weight"])).tolist():
        src_root = find_root(parents, src[edge_idx])
        dst_root = find_root(parents, dst[edge_idx])
        if src_root != dst_root:
            forest_indices.append(edge_idx)
            is_certain.append(
                src_root not in boundary_nodes or dst_root not in boundary_nodes
            )
            root, child = (
                (src_root, dst_root)
                if src_root in boundary_nodes
                else (dst_root, src_root)
            )
            parents[child] = root
    yield pa.record_batch(
        {
            **{name: values[forest_indices] for name, values in edges.items()},
            "certain": is_certain,
        }
    )


def _drop_cycle_edges(
    batches: Iterator[pa.RecordBatch], task_rows: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to its minimum spanning forest. The heaviest edge of a cycle cannot be in the MST."""
    for chunk in coalesce_batches(batches, task_rows):
        for forest in _kruskal_partition(iter(chunk.to_batches()), True):
            yield forest.drop_columns("certain").sort_by("src")


def _boruvka_step(edges: DataFrame) -> DataFrame:
    """Run one Boruvka step: flag each node's lightest edge as ``certain``, which at least halves the node count."""
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"), "weight", "a", "b"
    )
    min_edges = first_per_key(endpoints, ["node"], ["weight", "a", "b"]).selectExpr(
        "a", "b", "true AS certain"
    )
    return edges.join(min_edges.distinct(), ["a", "b"], "left").fillna(
        False, ["certain"]
    )


def minimum_spanning_forest(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return the edges (``a``, ``b``, ``weight``) of the minimum spanning forest, breaking ties by lowest ``a``, ``b``.

    Converges in the fewest passes when the node ids ``src`` and ``dst`` of an edge tend to be close.
    """
    edges = canonicalize_edges(edges)
    forest_parts = []
    prev_n_edges = np.inf
    while True:
        edges, n_edges = materialize_with_count(edges)
        if n_edges <= task_rows:
            break
        if n_edges > _STALL_RATIO * prev_n_edges:
            # Kruskal makes no progress on a node whose edges do not fit in one partition, so fall back to Boruvka.
            flagged = materialize(_boruvka_step(edges))
        else:
            partitioned = range_partition_edges(edges, n_edges, task_rows)
            flagged = materialize(
                partitioned.mapInArrow(
                    lambda batches: _kruskal_partition(batches, False),
                    _FILTERED_EDGE_SCHEMA,
                )
            )
        forest_parts.append(
            flagged.filter("certain").select("a", "b", "weight").distinct()
        )
        labels = connected_components(flagged.filter("certain"), task_rows=task_rows)
        contracted = relabel(
            flagged.filter("NOT certain").drop("certain"), labels, "src", "dst"
        )
        edges = first_per_key(
            canonicalize_edges(contracted), ["src", "dst"], ["weight", "a", "b"]
        )
        prev_n_edges = n_edges
    # At most task_rows edges remain, so a single partition is safe.
    final_edges = edges.repartition(1).mapInArrow(
        lambda batches: _kruskal_partition(batches, True), _FILTERED_EDGE_SCHEMA
    )
    return union_all([*forest_parts, final_edges.select("a", "b", "weight")])


def build_site_mst(
    sites_with_core: DataFrame,
    tile_sites: int = MAX_SITES_PER_TILE,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Build the MST (``a``, ``b``, ``weight``) over the ids of distinct sites that have a ``core`` distance."""

    def build_tile_forest(
        edges: list[pa.RecordBatch], _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return _drop_cycle_edges(iter(edges), np.inf)

    query_sites = sites_with_core.selectExpr("*", "true AS asks")
    candidates = search(
        query_sites,
        _CONE_QUERIES,
        _EDGE_SCHEMA,
        tile_sites=tile_sites,
        condense=build_tile_forest,
    )
    # Edges arrive grouped by tile, so most cycles can be removed before the shuffle.
    pruned_edges = candidates.mapInArrow(
        lambda batches: _drop_cycle_edges(batches, task_rows), _EDGE_SCHEMA
    )
    return minimum_spanning_forest(pruned_edges, task_rows)


def build_reachability_mst(
    points: DataFrame,
    id_col: str,
    x: str,
    y: str,
    k: int,
    tile_sites: int = MAX_SITES_PER_TILE,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Build the MST (``a`` < ``b``, ``weight``) over all rows, using k-th neighbour core distances. Empty below k rows.

    Coincident rows are linked to the minimum id at their point by their core distance, a lower bound on all their edges.
    """
    sites = materialize(
        with_site_core_distances(dedupe_points(points, id_col, x, y), k, tile_sites)
    ).filter("core IS NOT NULL")
    point_ids = points.selectExpr(f"{x} AS x", f"{y} AS y", f"bigint({id_col}) AS b")
    coincident_edges = (
        point_ids.join(sites, ["x", "y"])
        .filter("id < b")
        .selectExpr("id AS a", "b", "core AS weight")
    )
    return build_site_mst(sites, tile_sites, task_rows).unionByName(coincident_edges)
