"""Build the single-linkage hierarchy of a spanning tree in partitions of bounded size.

Each range partition first applies the merges that no merge outside it can precede. The remaining edges are sorted by
weight and split into bands. A band can be merged independently once its edge endpoints are relabelled with the
components built by earlier bands. This is done for all bands at once by divide and conquer: the components of each
earlier half relabel the later half (Wang, Yu, Gu and Shun, 2021).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, getbit, lit, struct

from rollgap.operators.components import (
    connected_components,
    find_root,
    collect_partition_columns,
)
from rollgap.operators.skew import skew_join
from rollgap.runtime import (
    TASK_ROWS,
    materialize,
    materialize_with_metrics,
    get_parallelism,
    union_all,
)

_NODE_SCHEMA = "node long, size long, level double, parent long, parent_level double"

# Each row is a merged node, a partition-local root, or a local root as an endpoint of the deferred edge (a, b).
_CONTRACTED_SCHEMA = f"{_NODE_SCHEMA}, a long, b long"
_CONTRACTED_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if dtype == "long" else pa.float64())
    for name, dtype in map(str.split, _CONTRACTED_SCHEMA.split(","))
)

# Number of bits reserved for the merge ids of each range partition.
_RANGE_BITS = 33


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge nodes within a range partition by ascending level. Leaves are self-loops; edges appear in both directions.

    A component's merges are deferred from its first edge that leaves the partition or reaches a deferred component.
    The first and last nodes are always deferred, because other partitions may hold some of their edges.
    """
    if not (columns := collect_partition_columns(batches)):
        return
    src, dst, size, level = (columns[name] for name in ("src", "dst", "size", "level"))
    is_leaf = src == dst
    roots = {
        leaf[0]: leaf
        for leaf in zip(*(column[is_leaf].tolist() for column in (src, size, level)))
    }
    mergeable = set(roots) - {src.min(), src.max()}
    order = np.lexsort((np.maximum(src, dst), np.minimum(src, dst), level))
    parents, rows, node = {}, [], -(TaskContext.get().partitionId() << _RANGE_BITS)
    for src_id, dst_id, edge_level in zip(
        *(column[order[~is_leaf[order]]].tolist() for column in (src, dst, level))
    ):
        left = find_root(parents, src_id)
        right = find_root(parents, dst_id)
        if left == right:
            continue
        if left in mergeable and right in mergeable:
            node -= 1
            children = roots.pop(left), roots.pop(right)
            rows += [(*child, node, edge_level, None, None) for child in children]
            parents[left] = parents[right] = node
            roots[node] = (node, children[0][1] + children[1][1], edge_level)
            mergeable.add(node)
        else:
            mergeable.discard(left)
            rows.append(
                (
                    left,
                    None,
                    edge_level,
                    None,
                    None,
                    min(src_id, dst_id),
                    max(src_id, dst_id),
                )
            )
    rows += [(*root, None, None, None, None) for root in roots.values()]
    yield pa.record_batch(list(zip(*rows)), schema=_CONTRACTED_ARROW_SCHEMA)


def _merge_band(band: pa.Table) -> pa.Table:
    """Apply a band's merges in order. Endpoints ``a`` and ``b`` hold (node, size, level) as of the band's start."""
    band = band.sort_by([("node", "descending")])
    endpoints_a, endpoints_b = (
        zip(*(field.to_pylist() for field in band[side].flatten()))
        for side in ("a", "b")
    )
    parents, merged, rows = {}, {}, []
    for node, level, *endpoints in zip(
        band["node"].to_pylist(), band["level"].to_pylist(), endpoints_a, endpoints_b
    ):
        size = 0
        for endpoint in endpoints:
            child, child_size, child_level = merged.pop(
                find_root(parents, endpoint[0]), endpoint
            )
            rows.append((child, child_size, child_level, node, level))
            parents[child] = node
            size += child_size
        merged[node] = (node, size, level)
    return pa.table(
        list(zip(*rows)), names=["node", "size", "level", "parent", "parent_level"]
    )


def _after(early: DataFrame, late: DataFrame, task_rows: int) -> DataFrame:
    """Replace each endpoint of the ``late`` merges with the root of its component after the ``early`` merges."""
    labels = connected_components(
        early.selectExpr("a.node AS src", "b.node AS dst"), task_rows=task_rows
    )
    endpoints = (
        early.selectExpr("inline(array(a, b))", "node AS merge", "level AS merge_level")
        .groupBy("node", "size")
        .agg(F.min("merge").alias("last_merge"), F.max("merge_level").alias("level"))
    )
    root = struct(
        F.min("last_merge").alias("node"),
        F.sum("size").alias("size"),
        F.max("level").alias("level"),
    )
    roots = endpoints.join(labels, "node").groupBy("component").agg(root.alias("top"))
    root_lookup = materialize(
        skew_join(labels, roots, ["component"]).selectExpr("node AS piece", "top")
    )
    for side in ("a", "b"):
        joined = late.join(root_lookup, col(f"{side}.node") == col("piece"), "left")
        late = joined.withColumn(side, coalesce("top", side)).drop("piece", "top")
    return late


def _merge_in_bands(
    leaves: DataFrame, tree: DataFrame, n_leaves: int, first: int, task_rows: int
) -> DataFrame:
    """Build the hierarchy above arbitrary leaf nodes, assigning merge ids in descending order from ``first``."""
    for side in ("a", "b"):
        tree = tree.join(
            leaves.selectExpr(
                f"node AS {side}", f"struct(node, size, level) AS leaf_{side}"
            ),
            side,
        )
    n_bands = 1 + n_leaves // task_rows
    ordered = tree.repartitionByRange(n_bands, "level", "a", "b").sortWithinPartitions(
        "level", "a", "b"
    )
    merges = materialize(
        ordered.selectExpr(
            "spark_partition_id() AS band",
            f"{first} - monotonically_increasing_id() AS node",
            "level",
            "leaf_a AS a",
            "leaf_b AS b",
        )
    )
    for bit in reversed(range((n_bands - 1).bit_length())):
        is_early = getbit("band", lit(bit)) == 0
        early = merges.filter(is_early)
        late = merges.filter(~is_early)
        merges = materialize(early.unionByName(_after(early, late, task_rows)))
    bands = merges.repartition(
        min(2 * n_bands, get_parallelism(tree.sparkSession)), "band"
    )
    return bands.groupBy("band").applyInArrow(_merge_band, _NODE_SCHEMA)


def single_linkage(
    leaves: DataFrame, tree: DataFrame, n_leaves: int, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return one row per non-root dendrogram node: ``node``, ``size``, ``level``, ``parent`` and ``parent_level``.

    ``leaves`` has a non-negative ``node``, a ``size`` and a ``level``; ``tree`` connects nodes ``a`` and ``b`` at a
    ``level``. Merges get negative ids, and an ancestor always has a lower id than its descendants. Performance is
    best when the endpoints of most edges have nearby ids.
    """
    if n_leaves < task_rows:
        return _merge_in_bands(leaves, tree, n_leaves, -1, task_rows)
    self_loops = leaves.selectExpr("node AS src", "node AS dst", "size", "level")
    edges = tree.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "0L AS size", "level")
    n_partitions = 1 + 3 * n_leaves // task_rows
    partitioned = union_all([self_loops, edges]).repartitionByRange(
        n_partitions, "src", "dst"
    )
    is_root = "parent IS NULL AND a IS NULL"
    contracted, metrics = materialize_with_metrics(
        partitioned.mapInArrow(_merge_range, _CONTRACTED_SCHEMA),
        {"n": f"count_if({is_root})"},
    )
    endpoints_by_edge = contracted.filter("a IS NOT NULL").groupBy(
        struct("a", "b").alias("edge"), "level"
    )
    deferred_edges = endpoints_by_edge.agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    ).drop("edge")
    upper_nodes = _merge_in_bands(
        contracted.filter(is_root),
        deferred_edges,
        metrics["n"],
        -1 - (n_partitions << _RANGE_BITS),
        task_rows,
    )
    return (
        contracted.filter("parent IS NOT NULL").drop("a", "b").unionByName(upper_nodes)
    )
