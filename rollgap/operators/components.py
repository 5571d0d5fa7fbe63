"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, xxhash64

from rollgap.operators.skew import skew_join
from rollgap.runtime import TASK_ROWS, materialize, materialize_with_count

_LABEL_SCHEMA = "node long, component long"


def collect_partition_columns(
    batches: Iterator[pa.RecordBatch],
) -> dict[str, np.ndarray]:
    """Load a partition as NumPy arrays by column, or an empty dict if it has no rows. Callers must bound its size."""
    non_empty = [batch for batch in batches if batch.num_rows]
    if not non_empty:
        return {}
    table = pa.Table.from_batches(non_empty)
    return {name: table[name].to_numpy() for name in table.column_names}


def label_local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of the nodes 0 to n - 1 with the minimum node id in its connected component."""
    root = np.arange(n)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each source node with the minimum-rank node it is connected to within the partition."""
    if not (edges := collect_partition_columns(batches)):
        return
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )

    # Reindex the nodes by ascending rank.
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    nodes = nodes[rank_order]
    left, right = np.split(np.argsort(rank_order)[inverse_idx], 2)
    sources = np.unique(left)
    roots = label_local_components(len(nodes), left, right)
    yield pa.record_batch({"node": nodes[sources], "component": nodes[roots[sources]]})


def find_root(parents: dict[int, int], node: int) -> int:
    """Return a node's root in a union-find forest, applying path halving to speed up later lookups."""
    while (parent := parents.get(node, node)) != node:
        grandparent = parents.get(parent, parent)
        parents[node] = grandparent
        node = grandparent
    return node


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src`` is less than ``dst``."""
    return edges.filter("src != dst").withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def range_partition_edges(edges: DataFrame, n_edges: int, task_rows: int) -> DataFrame:
    """Emit each edge in both directions, range-partitioned by source with about ``task_rows`` rows per partition."""
    return _symmetrize_edges(edges).repartitionByRange(
        1 + 2 * n_edges // task_rows, "src", "dst"
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in the given columns with their component ids. Unlabelled nodes keep their own id."""
    result = df
    for name in columns:
        lookup = labels.selectExpr(f"node AS {name}", "component AS _label")
        result = (
            skew_join(result, lookup, [name], "left")
            .withColumn(name, coalesce("_label", name))
            .drop("_label")
        )
    return result.select(*df.columns)


def connected_components(
    edges: DataFrame, max_edges: int | None = None, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Label each ``node`` of the edges (``src``, ``dst``) with the minimum id in its ``component``, ignoring loops.

    While the graph is too large for one task, its edges are range-partitioned and each partition's local components
    are contracted. Pseudorandom ranks make even a long chain shrink geometrically (Łącki, Mirrokni and Włodarczyk,
    2018), and the edges of a high-degree node simply span several partitions. ``max_edges`` is a known upper bound
    on the number of edges, which can avoid a count.
    """
    edges = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").filter(
        "src != dst"
    )
    n_edges = max_edges
    if n_edges is None or n_edges > task_rows:
        edges, n_edges = materialize_with_count(edges)

    label_history = []
    while n_edges > task_rows:
        seed = lit(len(label_history))
        ranks = {"src_rank": xxhash64("src", seed), "dst_rank": xxhash64("dst", seed)}
        partial_labels = (
            range_partition_edges(edges, n_edges, task_rows)
            .withColumns(ranks)
            .mapInArrow(_label_partition, _LABEL_SCHEMA)
        )
        labels = materialize(
            partial_labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        edges, n_edges = materialize_with_count(
            canonicalize_edges(relabel(edges, labels, "src", "dst")).distinct()
        )
        label_history.append(labels)

    # At most task_rows edges remain, so they fit in a single partition.
    remaining_edges = _symmetrize_edges(edges.repartition(1)).selectExpr(
        "*", "src AS src_rank", "dst AS dst_rank"
    )
    labels = materialize(remaining_edges.mapInArrow(_label_partition, _LABEL_SCHEMA))
    if not label_history:
        return labels
    for previous_labels in reversed(label_history):
        labels = materialize(relabel(previous_labels, labels, "component"))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return materialize(
        skew_join(labels, min_nodes, ["component"]).selectExpr(
            "node", "lowest AS component"
        )
    )


def find_forest_roots(
    links: DataFrame, max_links: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Label each node with its root for ``relabel``, given up to ``max_links`` links from ``src`` to parent ``dst``.

    A parent must have a lower id than its children. Links are range-partitioned by parent and resolved within each
    partition, so only the partition-local roots are passed to ``connected_components``.
    """
    if max_links <= task_rows:
        return connected_components(links, max_links, task_rows)
    partitioned = links.repartitionByRange(1 + max_links // task_rows, "dst", "src")
    ranked = partitioned.selectExpr("src", "dst", "src AS src_rank", "dst AS dst_rank")
    local_labels = materialize(ranked.mapInArrow(_label_partition, _LABEL_SCHEMA))
    unresolved = local_labels.join(
        local_labels.selectExpr("component AS node").distinct(), "node", "left_semi"
    )
    roots = connected_components(
        unresolved.selectExpr("node AS src", "component AS dst"), task_rows=task_rows
    )
    return materialize(relabel(local_labels, roots, "component"))
