"""Convex hulls of grouped points."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, inline, spark_partition_id

from rollgap.functions.geometry import POINT_TYPE

Point = tuple[float, float]

_POINT_CHUNK_SIZE = 10_000
_HULL_BATCH_SIZE = 1000
_HULLS_PER_MERGE = 256
_HULL_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "corners": pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})),
    }
)


def _is_left_turn(a: Point, b: Point, c: Point) -> bool:
    det_left = (b[0] - a[0]) * (c[1] - a[1])
    det_right = (b[1] - a[1]) * (c[0] - a[0])
    if isinstance(det_left, float) and abs(det_left - det_right) <= 1e-14 * (
        abs(det_left) + abs(det_right)
    ):
        return _is_left_turn(*((Fraction(x), Fraction(y)) for x, y in (a, b, c)))
    return det_left > det_right


def compute_hull_vertices(points: list[Point]) -> list[Point]:
    """Return the hull vertices counter-clockwise, starting from the lowest x, then y.

    Uses Andrew's monotone chain algorithm with exact orientation tests.
    """
    sorted_points, vertices = sorted(set(points)), []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while len(chain) > 1 and not _is_left_turn(chain[-2], chain[-1], point):
                chain.pop()
            chain.append(point)
        vertices += chain[:-1]
    return vertices or sorted_points


def _drop_interior_points(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop the points that lie clearly inside the octagon of their key's extreme points (Akl and Toussaint, 1978)."""
    keys, x, y = (column.to_numpy() for column in batch.columns)
    _, group_starts, group_ids = np.unique(keys, return_index=True, return_inverse=True)

    def argmax_per_group(values: np.ndarray) -> np.ndarray:
        is_max = values == np.maximum.reduceat(values, group_starts)[group_ids]
        return np.maximum.reduceat(
            np.where(is_max, np.arange(len(keys)), group_starts[group_ids]),
            group_starts,
        )[group_ids]

    extreme_idx = [
        argmax_per_group(projection)
        for projection in (x, x + y, y, y - x, -x, -x - y, -y, x - y)
    ]
    is_interior = (extreme_idx[0] != extreme_idx[4]) & (
        extreme_idx[2] != extreme_idx[6]
    )
    for a, b in pairwise([*extreme_idx, extreme_idx[0]]):
        det_left = (x[b] - x[a]) * (y - y[a])
        det_right = (y[b] - y[a]) * (x - x[a])
        is_interior &= (a == b) | (
            det_left - det_right > 1e-12 * (np.abs(det_left) + np.abs(det_right))
        )
    return batch.filter(pa.array(~is_interior))


def _stream_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each key's hull from (key, x, y) rows sorted by key, buffering only its vertices and one chunk."""
    rows = (
        row
        for batch in batches
        if batch.num_rows
        for row in zip(*_drop_interior_points(batch).to_pydict().values())
    )
    for key, group in groupby(rows, itemgetter(0)):
        vertices = []
        while chunk := [(x, y) for _, x, y in islice(group, _POINT_CHUNK_SIZE)]:
            vertices = compute_hull_vertices(vertices + chunk)
        yield {"key": key, "corners": vertices}


def _compute_partial_hulls(points: DataFrame) -> DataFrame:
    def compute_partition_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hulls = _stream_hulls(batches)
        while hull_batch := list(islice(hulls, _HULL_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(hull_batch, _HULL_SCHEMA)

    sorted_points = points.select("key", "x", "y").sortWithinPartitions("key")
    return sorted_points.mapInArrow(
        compute_partition_hulls, f"key long, corners array<{POINT_TYPE}>"
    )


def convex_hulls(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Return one row per integer key with its hull vertices in ``corners``, excluding collinear points on an edge.

    Every vertex of the full hull is also a vertex of its partition's hull. Partial hulls are therefore computed per
    partition, and only their vertices are shuffled and merged in two stages, regardless of group size.
    """
    partial_hulls = _compute_partial_hulls(
        points.selectExpr(f"bigint({key}) AS key", f"{x} AS x", f"{y} AS y").dropna()
    )
    merge_group = floor(spark_partition_id() / _HULLS_PER_MERGE).alias("share")
    merged_hulls = _compute_partial_hulls(
        partial_hulls.select("key", merge_group, inline("corners")).repartition(
            "key", "share"
        )
    )
    final_hulls = _compute_partial_hulls(
        merged_hulls.select("key", inline("corners")).repartition("key")
    )
    return final_hulls.withColumnRenamed("key", key)
