"""Exact intersection areas between the features of two polygon layers, computed by joining their edges.

A polygon is the signed sum of the regions below its edges. The intersection area of two polygons is therefore a sum
over edge pairs with overlapping x ranges: half the area between the two, added if one is an upper and the other a
lower edge, and subtracted otherwise. Both layers are first clipped to the same horizontal bands, so that an edge is
only joined to edges in the same grid cells, regardless of the layers' north-south extent.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollgap.functions.geometry import orient_rings, rings
from rollgap.operators.areas import explode_ring_edges
from rollgap.runtime import broadcast_if_small, checkpoint_measured, run_concurrently

BAND_EDGES = 32

_EDGE_BYTES = 100

# For disjoint polygons, the rounding error stays below this fraction of the sum of absolute terms.
_AREA_EPSILON = 1e-12


def _extract_edges(layer: DataFrame, id_col: str) -> DataFrame:
    oriented = layer.select(
        col(id_col).alias("id"), rings(orient_rings(col("geom"))).alias("rings")
    )
    return explode_ring_edges(
        oriented.selectExpr("id", "explode_outer(rings) AS ring")
    ).hint("rebalance")


def _clip_to_bands(edges: DataFrame, band_height: float) -> DataFrame:
    """Clip each feature into closed parts per ``band`` and return their non-vertical edges.

    By the even-odd rule, a feature covers a band boundary from each odd crossing to the next. Those segments close
    the parts on both sides of the boundary.
    """

    def interpolate_x(y: str) -> str:
        return f"if({y} = y2, x2, x1 + (x2 - x1) * try_divide({y} - y1, y2 - y1))"

    height_sql = f"{band_height!r}D"
    segments = (
        edges.selectExpr(
            "*",
            f"explode(sequence(floor(y1 / {height_sql}), floor(y2 / {height_sql}))) AS band",
        )
        .selectExpr("*", f"band * {height_sql} AS south")
        .selectExpr(
            "*",
            *(
                f"least(greatest({y}, south), south + {height_sql}) AS cut_{y}"
                for y in ("y1", "y2")
            ),
        )
    )
    endpoints = [
        f"if(cut_y1 = y1, x1, {interpolate_x('cut_y1')}) AS x1",
        "cut_y1 AS y1",
        f"{interpolate_x('cut_y2')} AS x2",
        "cut_y2 AS y2",
    ]
    window_sql = "OVER (PARTITION BY id, band ORDER BY x1)"
    closing_edges = (
        segments.filter("least(y1, y2) < south")
        .selectExpr("id", "band", "south", f"{interpolate_x('south')} AS x1")
        .selectExpr(
            "*",
            f"lead(x1) {window_sql} AS x2",
            f"row_number() {window_sql} AS crossing",
        )
        .filter("crossing % 2 = 1")
        .selectExpr("*", "explode(array(true, false)) AS eastward")
        .selectExpr(
            "id",
            "if(eastward, band, band - 1) AS band",
            "x1",
            "south AS y1",
            "x2",
            "south AS y2",
            "eastward",
        )
    )
    return (
        segments.selectExpr("id", "band", *endpoints, "eastward")
        .unionByName(closing_edges)
        .filter("x1 < x2")
    )


def _materialize_with_stats(
    sides: list[DataFrame], extent_expr: str
) -> tuple[list[DataFrame], list[int], float]:
    """Checkpoint each join side and return the DataFrames, their edge counts and the largest mean extent."""
    checkpoint_fn = partial(
        checkpoint_measured, n=count("*"), mean=expr(f"coalesce(avg({extent_expr}), 0)")
    )
    checkpointed, stats = zip(
        *run_concurrently(
            sides[0].sparkSession, *(partial(checkpoint_fn, side) for side in sides)
        )
    )
    return (
        list(checkpointed),
        [side["n"] for side in stats],
        max(side["mean"] for side in stats) or 1.0,
    )


def _assign_to_cells(edges: DataFrame, cell_width: float, alias: str) -> DataFrame:
    strip_expr = f"explode(sequence(floor(x1 / {cell_width!r}D), floor(x2 / {cell_width!r}D))) AS strip"
    return edges.selectExpr(f"struct(* EXCEPT (band)) AS {alias}", "band", strip_expr)


def compute_intersection_areas(
    layer: DataFrame,
    id_col: str,
    regions: DataFrame,
    region_id_col: str,
    band_edges: float = BAND_EDGES,
) -> DataFrame:
    """Return the overlapping feature-region pairs with their ``common_area``. Both layers must share a planar SRID.

    The band height is at least ``band_edges`` times the mean edge height. This affects performance, not the result.
    """
    sides, _, mean_height = _materialize_with_stats(
        [_extract_edges(layer, id_col), _extract_edges(regions, region_id_col)],
        "abs(y2 - y1)",
    )
    # Use a power of two so that division is exact and no vertex is assigned to the wrong band.
    band_height = 2.0 ** math.ceil(math.log2(band_edges * mean_height))
    # Cells are at least as wide as the mean edge of either side, so each side's row count at most triples.
    (feature_edges, region_edges), (_, n_region_edges), cell_width = (
        _materialize_with_stats(
            [_clip_to_bands(side, band_height) for side in sides], "x2 - x1"
        )
    )
    region_edges = broadcast_if_small(
        _assign_to_cells(region_edges, cell_width, "f"),
        3 * n_region_edges * _EDGE_BYTES,
    )

    def vertical_gap_expr(x: str) -> str:
        e_dy, f_dy = (
            f"({edge}.y2 - {edge}.y1) * (({x} - {edge}.x1) / ({edge}.x2 - {edge}.x1))"
            for edge in "ef"
        )
        return f"e.y1 - f.y1 + {e_dy} - {f_dy} AS {x}_gap"

    mean_gap = """if(
        west_gap * east_gap >= 0,
        abs(west_gap + east_gap),
        (west_gap * west_gap + east_gap * east_gap) / abs(west_gap - east_gap)
    ) / 2"""
    area_terms = (
        _assign_to_cells(feature_edges, cell_width, "e")
        .join(region_edges, ["band", "strip"])
        .selectExpr("*", "greatest(e.x1, f.x1) AS west", "least(e.x2, f.x2) AS east")
        .filter(f"west < east AND strip = floor(west / {cell_width!r}D)")
        .selectExpr("*", vertical_gap_expr("west"), vertical_gap_expr("east"))
        .selectExpr(
            f"e.id AS {id_col}",
            f"f.id AS {region_id_col}",
            f"if(e.eastward = f.eastward, -1, 1) * (east - west) * {mean_gap} / 2 AS term",
        )
    )
    areas = area_terms.groupBy(id_col, region_id_col).agg(
        F.sum("term").alias("common_area"), expr("sum(abs(term)) AS total")
    )
    return areas.filter(f"common_area > {_AREA_EPSILON} * total").drop("total")
