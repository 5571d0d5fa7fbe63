"""Well-known text (WKT) serialization and parsing for points and shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    concat,
    concat_ws,
    element_at,
    forall,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from rollgap.functions.geometry import map_vertices, rings, make_vertex

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POSITION = rf"{_NUMBER}\s++{_NUMBER}"


def _list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers prevent a regex stack overflow on rings with many thousands of vertices.
    return rf"\(\s*+{item_pattern}(?:\s*+,\s*+{item_pattern})*+\s*+\)"


_POLYGON = _list_pattern(_list_pattern(_POSITION))
_SHAPE_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON}|MULTIPOLYGON\s*+{_list_pattern(_POLYGON)})\s*+\z"
_POINT_PATTERN = rf"(?i)\A\s*+POINT\s*+\(\s*+({_NUMBER})\s++({_NUMBER})\s*+\)\s*+\z"


def _format_position(point: Column, decimals: int | None) -> Column:
    if decimals is None:
        return concat_ws(" ", point["x"], point["y"])
    number_format = lit("0." + "0" * decimals)
    return concat_ws(
        " ",
        *(call_function("format_number", point[axis], number_format) for axis in "xy"),
    )


def _format_list(items: Column) -> Column:
    return concat(lit("("), array_join(items, ", "), lit(")"))


def _raise_parse_error(text: Column, expected: str) -> Column:
    return raise_error(
        concat(lit(f"not the well-known text of {expected}: "), left(text, lit(80)))
    )


def point_to_wkt(point: Column, decimals: int | None = None) -> Column:
    """Serialize a point as ``POINT (x y)``, preserving nulls. Round-trips exactly unless ``decimals`` is set."""
    return when(
        point.isNotNull(),
        concat(lit("POINT ("), _format_position(point, decimals), lit(")")),
    )


def shape_to_wkt(shape: Column, decimals: int = 7) -> Column:
    """Serialize a shape as ``POLYGON (...)`` for a single polygon or ``MULTIPOLYGON (...)`` for several."""
    positions = map_vertices(shape, lambda point: _format_position(point, decimals))
    polygons = transform(
        positions, lambda polygon: _format_list(transform(polygon, _format_list))
    )
    return when(size(shape) == 1, concat(lit("POLYGON "), polygons[0])).otherwise(
        concat(lit("MULTIPOLYGON "), _format_list(polygons))
    )


def point_from_wkt(text: Column) -> Column:
    """Parse a WKT point. Nulls are preserved; any other input fails the job."""
    x, y = (
        regexp_extract(text, _POINT_PATTERN, group).cast("double") for group in (1, 2)
    )
    return when(text.rlike(_POINT_PATTERN), make_vertex(x, y)).when(
        text.isNotNull(), _raise_parse_error(text, "a point")
    )


def shape_from_wkt(text: Column) -> Column:
    """Parse a WKT polygon or multipolygon with closed rings. Nulls are preserved; any other input fails the job."""

    def parse_point(position: Column) -> Column:
        x, y = (
            substring_index(trim(position), " ", count).cast("double")
            for count in (1, -1)
        )
        return make_vertex(x, y)

    def parse_polygon(polygon_text: Column) -> Column:
        return transform(
            split(polygon_text, r"\) *, *\("),
            lambda ring: transform(split(ring, ","), parse_point),
        )

    def validate_closed_rings(shape: Column) -> Column:
        all_closed = forall(
            rings(shape),
            lambda ring: (size(ring) >= 4) & (ring[0] == element_at(ring, -1)),
        )
        return when(all_closed, shape).otherwise(
            _raise_parse_error(text, "a polygon with closed rings")
        )

    body = btrim(regexp_replace(text, r"\A[^(]*|[\s&&[^ ]]", " "), lit("() "))
    parsed = transform(split(body, r"\) *\) *, *\( *\("), parse_polygon)
    # Wrap in a single-element array so the text is parsed only once for both validation and the result.
    validated = transform(array(parsed), validate_closed_rings)[0]
    return when(text.rlike(_SHAPE_PATTERN), validated).when(
        text.isNotNull(), _raise_parse_error(text, "a polygon or multipolygon")
    )
