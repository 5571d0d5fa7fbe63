"""Planar geometry using native Spark types.

A *point* is ``struct<x, y>``. A *shape* is an array of polygons, each an array of closed rings (the shell first,
then its holes), each an array of points; a single polygon is a shape with one element. Tables store the
coordinate reference system of their ``geom`` column in a separate ``srid`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    conv,
    flatten,
    floor,
    greatest,
    hypot,
    least,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

POINT_TYPE = "struct<x:double,y:double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"

LONLAT_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")
XY_BOUNDS = ("min_x", "min_y", "max_x", "max_y")


def make_vertex(x: Column, y: Column) -> Column:
    """Build a point from coordinates that are known to be non-null."""
    return struct(x.alias("x"), y.alias("y"))


def make_point(x: Column, y: Column) -> Column:
    """Build a point, or return null if either coordinate is null."""
    return when(x.isNotNull() & y.isNotNull(), make_vertex(x, y))


def is_valid_lonlat(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude are in range, excluding the poles. Returns false for null and NaN."""
    return coalesce((F.abs(lon) <= 180) & (F.abs(lat) < 90), lit(False))


def rings(shape: Column) -> Column:
    """Return all rings of a shape."""
    return flatten(shape)


def vertices(shape: Column) -> Column:
    """Return all vertices of a shape, including each ring's closing vertex."""
    return flatten(rings(shape))


def geometry_type(shape: Column) -> Column:
    """Return ``polygon`` for a single polygon and ``multipolygon`` for several."""
    return when(size(shape) == 1, "polygon").when(size(shape) > 1, "multipolygon")


def hole_count(shape: Column) -> Column:
    """Count the interior rings of a shape."""
    return size(rings(shape)) - size(shape)


def bounds(shape: Column, names: tuple[str, str, str, str] = XY_BOUNDS) -> list[Column]:
    """Return a shape's bounding box as four named columns: min x, min y, max x and max y."""
    points = vertices(shape)
    xs, ys = points["x"], points["y"]
    bbox = (array_min(xs), array_min(ys), array_max(xs), array_max(ys))
    return [bound.alias(name) for bound, name in zip(bbox, names)]


def box(min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Build an axis-aligned rectangle as a shape."""
    corners = [
        make_vertex(min_x, min_y),
        make_vertex(max_x, min_y),
        make_vertex(max_x, max_y),
        make_vertex(min_x, max_y),
    ]
    return array(array(array(*corners, corners[0])))


def map_vertices(shape: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every vertex, preserving the order of polygons, rings and vertices."""
    return transform(
        shape, lambda polygon: transform(polygon, lambda ring: transform(ring, func))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean_vertex(shape: Column) -> tuple[Column, Column]:
    """Return the mean x and y of a shape's vertices, including closing vertices."""
    points = vertices(shape)
    return _array_sum(points["x"]) / size(points), _array_sum(points["y"]) / size(
        points
    )


def _sum_over_edges(
    ring: Column, edge_func: Callable[[Column, Column], Column]
) -> Column:
    n_edges = size(ring) - 1
    return _array_sum(
        zip_with(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), edge_func)
    )


def signed_area(ring: Column) -> Column:
    """Compute the signed area of a ring, which is positive for counter-clockwise orientation.

    Y coordinates are taken relative to the first vertex to avoid precision loss on small rings far from the origin.
    """
    base_y = ring[0]["y"]
    return (
        _sum_over_edges(
            ring,
            lambda a, b: (a["x"] - b["x"]) * ((a["y"] - base_y) + (b["y"] - base_y)),
        )
        / 2
    )


def area(shape: Column) -> Column:
    """Compute the area of the shells minus their holes, regardless of ring orientation."""

    def ring_area(ring: Column, ring_index: Column) -> Column:
        return F.abs(signed_area(ring)) * when(ring_index == 0, 1).otherwise(-1)

    return _array_sum(
        flatten(transform(shape, lambda polygon: transform(polygon, ring_area)))
    )


def distance(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two points."""
    return hypot(a["x"] - b["x"], a["y"] - b["y"])


def perimeter(shape: Column) -> Column:
    """Compute the total length of all rings, including holes."""
    return _array_sum(
        transform(rings(shape), lambda ring: _sum_over_edges(ring, distance))
    )


def orient_rings(shape: Column) -> Column:
    """Orient shells counter-clockwise and holes clockwise, so the interior is to the left of every edge."""

    def orient_ring(ring: Column, ring_index: Column) -> Column:
        return when((signed_area(ring) > 0) == (ring_index == 0), ring).otherwise(
            reverse(ring)
        )

    return transform(shape, lambda polygon: transform(polygon, orient_ring))


def z_order(
    x: Column,
    y: Column,
    min_x: Column | float,
    min_y: Column | float,
    span: Column | float,
) -> Column:
    """Compute the Z-order (Morton) index within a square extent. Sorting by it preserves spatial locality."""
    max_cell = (1 << 31) - 1

    def spread_bits(offset: Column) -> Column:
        cell = least(greatest(floor(offset / span * max_cell), lit(0)), lit(max_cell))
        # Parsing the binary digits as base 4 inserts a zero bit between them, ready for interleaving.
        return conv(F.bin(cell), 4, 10).cast("long")

    return spread_bits(x - min_x) * 2 + spread_bits(y - min_y)
