"""DataFrame operations for creating geometry columns, setting their SRID and reprojecting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from rollgap.functions.geometry import POINT_TYPE, make_point, map_vertices
from rollgap.functions.projection import (
    NAD83,
    STATE_GRID,
    STATE_PROJECTION,
    WGS84,
    is_geographic,
    to_metres,
)


def set_srid(df: DataFrame, srid: int) -> DataFrame:
    """Set the SRID without transforming the coordinates."""
    return df.withColumn("srid", lit(srid))


def with_points(df: DataFrame, x: str, y: str, srid: int = WGS84) -> DataFrame:
    """Add ``geom`` and ``srid``. The point is null if either coordinate is null."""
    return df.withColumns({"geom": make_point(col(x), col(y)), "srid": lit(srid)})


def with_projected_coords(
    df: DataFrame, lon: str = "oa_lon", lat: str = "oa_lat"
) -> DataFrame:
    """Add ``x`` and ``y`` projected to the state grid. Both are null if the longitude or latitude is invalid."""
    point = to_metres(col(lon), col(lat))
    return df.withColumns({"x": point["x"], "y": point["y"]})


def reproject(df: DataFrame, srid: int) -> DataFrame:
    """Reproject the points or shapes in ``geom`` from each row's ``srid`` to the target SRID."""
    project = STATE_PROJECTION.inverse if is_geographic(srid) else to_metres

    def transform_point(point: Column) -> Column:
        return when(point.isNotNull(), project(point["x"], point["y"]))

    geom, source_srid = col("geom"), col("srid")
    transformed = (
        transform_point(geom)
        if dict(df.dtypes)["geom"] == POINT_TYPE
        else map_vertices(geom, transform_point)
    )
    from_degrees, from_metres = (
        (geom, transformed) if is_geographic(srid) else (transformed, geom)
    )
    result = (
        when(source_srid.isin(WGS84, NAD83), from_degrees)
        .when(source_srid == STATE_GRID, from_metres)
        .otherwise(raise_error(format_string("SRID %s is not supported", source_srid)))
    )
    return df.withColumns({"geom": result, "srid": lit(srid)})
