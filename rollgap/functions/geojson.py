"""GeoJSON (RFC 7946) serialization and parsing for longitude/latitude geometries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    format_string,
    from_json,
    get_json_object,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from rollgap.functions.geometry import map_vertices, orient_rings, make_vertex


def _point_coordinates(point: Column) -> Column:
    return array(point["x"], point["y"])


def _geometry_json(geom_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geom_type).alias("type"), coordinates.alias("coordinates"))
    )


def shape_to_geojson(shape: Column) -> Column:
    """Serialize a shape as a Polygon or MultiPolygon, with shells counter-clockwise and holes clockwise."""
    polygons = map_vertices(orient_rings(shape), _point_coordinates)
    return when(size(shape) == 1, _geometry_json("Polygon", polygons[0])).otherwise(
        _geometry_json("MultiPolygon", polygons)
    )


def outline_to_geojson(vertices: Column) -> Column:
    """Serialize counter-clockwise vertices as a Point (one vertex), LineString (two) or Polygon (more)."""
    positions = transform(vertices, _point_coordinates)
    return (
        when(size(vertices) == 1, _geometry_json("Point", positions[0]))
        .when(size(vertices) == 2, _geometry_json("LineString", positions))
        .otherwise(
            _geometry_json("Polygon", array(array_append(positions, positions[0])))
        )
    )


def feature(geometry: Column, *properties: Column | str) -> Column:
    """Build a single-line Feature from a GeoJSON geometry and property columns."""
    properties_json = to_json(struct(*properties), {"ignoreNullFields": "false"})
    return format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties_json, geometry
    )


def shape_from_feature(feature_json: Column) -> Column:
    """Parse a Polygon or MultiPolygon Feature into a shape. Other geometry types return null."""
    geom_type = get_json_object(feature_json, "$.geometry.type")
    coordinates = get_json_object(feature_json, "$.geometry.coordinates")
    polygons = when(geom_type == "Polygon", format_string("[%s]", coordinates)).when(
        geom_type == "MultiPolygon", coordinates
    )
    return map_vertices(
        from_json(polygons, "array<array<array<array<double>>>>"),
        lambda xy: make_vertex(xy[0], xy[1]),
    )
