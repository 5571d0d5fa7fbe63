"""Exact nearest neighbours and k-th neighbour distances, with no maximum search radius required."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    sort_array,
)

from rollgap.operators.tile_search import MAX_SITES_PER_TILE, search
from rollgap.runtime import union_all

_NEAREST_SCHEMA = "id long, nearest long, distances array<double>"


def norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each offset. Shared by boxes and sites so that their distances compare exactly."""
    return np.sqrt(dx * dx + dy * dy)


@dataclass(frozen=True)
class _KNearestQuery:
    """Query for the distances to the ``k`` nearest points, where each site counts as ``weight`` points."""

    k: int

    def assess(
        self, query_points: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        west = boxes["x0"] - query_points["x"]
        east = query_points["x"] - boxes["x1"]
        south = boxes["y0"] - query_points["y"]
        north = query_points["y"] - boxes["y1"]
        min_distance = norm(
            np.maximum(np.maximum(west, east), 0),
            np.maximum(np.maximum(south, north), 0),
        )
        max_distance = norm(np.minimum(west, east), np.minimum(south, north))
        return min_distance, np.where(boxes["weight"] >= self.k, max_distance, np.inf)

    def answer(self, query_points: np.ndarray, sites: np.ndarray) -> pa.RecordBatch:
        distance = norm(query_points["x"] - sites["x"], query_points["y"] - sites["y"])
        order = np.lexsort((sites["id"], distance, query_points["slot"]))
        order = order.repeat(np.minimum(sites["weight"][order], self.k))
        _, starts, counts = np.unique(
            query_points["slot"][order], return_index=True, return_counts=True
        )
        top_k = order[np.arange(len(order)) - starts.repeat(counts) < self.k]
        offsets = np.append(0, np.minimum(counts, self.k).cumsum())
        return pa.record_batch(
            {
                "id": query_points["id"][order[starts]],
                "nearest": sites["id"][order[starts]],
                "distances": pa.ListArray.from_arrays(offsets, distance[top_k]),
            }
        )


def _keep_kth_distance(
    answers: list[pa.RecordBatch], travellers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Zero all but the last distance of sites that probe no other tile. Only that one is used, and zeros compress well."""
    for batch in answers:
        offsets = batch["distances"].offsets.to_numpy()
        distances = batch["distances"].values.to_numpy()
        keep_mask = np.isin(batch["id"].to_numpy(), travellers).repeat(np.diff(offsets))
        keep_mask[offsets[1:] - 1] = True
        masked_distances = pa.ListArray.from_arrays(
            offsets, np.where(keep_mask, distances, 0)
        )
        yield batch.drop_columns("distances").append_column(
            "distances", masked_distances
        )


def dedupe_points(points: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    """Deduplicate points into sites with ``x``, ``y``, the minimum ``id`` and the row count as ``weight``."""
    valid_points = points.selectExpr(
        f"{x} AS x", f"{y} AS y", f"bigint({id_col}) AS id"
    ).dropna()
    return valid_points.groupBy("x", "y").agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )


def with_site_core_distances(
    sites: DataFrame, k: int, tile_sites: int = MAX_SITES_PER_TILE
) -> DataFrame:
    """Add ``core``, each distinct site's distance to its k-th nearest point (self included); null below k points."""
    query_sites = sites.selectExpr("*", "0D AS core", "true AS asks")
    partials = search(
        query_sites,
        [_KNearestQuery(k)],
        _NEAREST_SCHEMA,
        tile_sites=tile_sites,
        condense=_keep_kth_distance,
    )
    kth_distance = get(sort_array(flatten(collect_list("distances"))), k - 1)
    return sites.join(partials.groupBy("id").agg(kth_distance.alias("core")), "id")


def with_core_distances(
    points: DataFrame,
    id_col: str,
    x: str,
    y: str,
    k: int,
    tile_sites: int = MAX_SITES_PER_TILE,
) -> DataFrame:
    """Add ``core_distance``, the distance from each row to its k-th nearest row, including itself."""
    core_distances = with_site_core_distances(
        dedupe_points(points, id_col, x, y), k, tile_sites
    )
    joined = points.join(
        core_distances.selectExpr(f"x AS {x}", f"y AS {y}", "core AS core_distance"),
        [x, y],
    )
    return joined.select(*points.columns, "core_distance")


def with_nearest_neighbour(
    points: DataFrame,
    id_col: str,
    targets: DataFrame,
    target_id_col: str,
    limit: float = math.inf,
    tile_sites: int = MAX_SITES_PER_TILE,
) -> DataFrame:
    """Add the ``distance`` to the nearest target point (``x``, ``y``) and its ``target_id_col``; the lowest id wins ties.

    Both columns are null if no target is within ``limit``.
    """
    query_sites = points.selectExpr(
        f"bigint({id_col}) AS id", "x", "y", "0L AS weight", "true AS asks"
    ).dropna()
    target_sites = dedupe_points(targets, target_id_col, "x", "y").withColumn(
        "asks", lit(False)
    )
    sites = union_all([query_sites, target_sites]).withColumn("core", lit(0.0))
    partials = search(sites, [_KNearestQuery(1)], _NEAREST_SCHEMA, limit, tile_sites)
    nearest = partials.groupBy("id").agg(
        expr(
            f"min(struct(distances[0] AS distance, nearest AS {target_id_col})) AS best"
        )
    )
    joined = points.join(
        nearest.selectExpr(f"id AS {id_col}", "best.*"), id_col, "left"
    )
    return joined.select(*points.columns, target_id_col, "distance")
