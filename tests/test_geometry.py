import json
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from rollgap.functions import geojson, geometry, wkt
from rollgap.functions.geometry import POINT_TYPE, SHAPE_TYPE
from rollgap.functions.projection import NAD83, STATE_GRID, WGS84
from rollgap.operators.geometry import reproject, with_projected_coords, with_points
from tests.tables import make_df, make_points_df, rectangle, ring, collect_sorted

HOLED_MULTIPOLYGON = [
    [rectangle(0, 0, 4, 4)[::-1], rectangle(1, 1, 2, 2)],
    [ring((10, 0), (13, 0), (10, 4))],
]


def evaluate_on_shape(spark, shape, function):
    return (
        make_df(spark, f"geom {SHAPE_TYPE}", [(shape,)])
        .select(function(col("geom")))
        .first()[0]
    )


def to_vertex_tuples(shape):
    return [
        [[tuple(vertex) for vertex in linear_ring] for linear_ring in polygon]
        for polygon in shape
    ]


def test_projects_known_points_to_state_grid(spark):
    lon_lat_df = make_points_df(spark, [(-100, 31 + 10 / 60), (-97.75, 30.25)]).toDF(
        "id", "lon", "lat"
    )
    result = collect_sorted(with_projected_coords(lon_lat_df, "lon", "lat"), "x", "y")
    np.testing.assert_allclose(
        result, [(1e6, 1e6), (1216100.53, 900783.75)], atol=0.005, rtol=0
    )


def test_invalid_coordinates_project_to_null(spark):
    rows = [
        (None, 30.0),
        (-97.0, None),
        (math.nan, 30.0),
        (-97.0, math.nan),
        (30.0, -97.0),
        (181.0, 0.0),
        (0.0, 90.0),
    ]
    assert set(
        collect_sorted(
            with_projected_coords(make_df(spark, "oa_lon double, oa_lat double", rows)),
            "x",
            "y",
        )
    ) == {(None, None)}


def test_projection_round_trips_worldwide(spark):
    coords = [(lon, lat) for lon in range(-175, 180, 25) for lat in range(-80, 90, 20)]
    points = with_points(make_points_df(spark, coords), "x", "y", NAD83)
    result = collect_sorted(
        reproject(reproject(points, STATE_GRID), WGS84),
        "id",
        "geom.x",
        "geom.y",
        "srid",
    )
    np.testing.assert_allclose(
        [row[1:] for row in result],
        [(*point, WGS84) for point in coords],
        atol=1e-9,
        rtol=0,
    )


def test_rejects_unsupported_srid(spark):
    with pytest.raises(PySparkException, match="SRID 3857 is not supported"):
        reproject(
            with_points(make_points_df(spark, [(1, 2)]), "x", "y", 3857), WGS84
        ).collect()


def test_measures_ignore_ring_orientation(spark):
    def compute_measures(geom):
        counts = (
            geometry.geometry_type(geom),
            geometry.hole_count(geom),
            size(geometry.vertices(geom)),
        )
        return struct(
            *counts,
            geometry.area(geom),
            geometry.perimeter(geom),
            *geometry.bounds(geom),
        )

    assert tuple(evaluate_on_shape(spark, HOLED_MULTIPOLYGON, compute_measures)) == (
        "multipolygon",
        1,
        14,
        21,
        32,
        0,
        0,
        13,
        4,
    )


def test_wkt_uses_fixed_decimal_places(spark):
    text = evaluate_on_shape(
        spark, [[ring((1e-7, -2), (12345678.5, 0.123456789), (0, 1))]], wkt.shape_to_wkt
    )
    start = "0.0000001 -2.0000000"
    assert (
        text
        == f"POLYGON (({start}, 12345678.5000000 0.1234568, 0.0000000 1.0000000, {start}))"
    )


@pytest.mark.parametrize(
    "shape",
    [
        HOLED_MULTIPOLYGON,
        HOLED_MULTIPOLYGON[:1],
        [[ring(*((step, step % 7) for step in range(30_000)), (0, -1))]],
    ],
)
def test_shapes_round_trip_through_wkt(spark, shape):
    text = evaluate_on_shape(spark, shape, wkt.shape_to_wkt)
    assert (
        to_vertex_tuples(
            spark.range(1).select(wkt.shape_from_wkt(lit(text))).first()[0]
        )
        == shape
    )


def test_wkt_parser_accepts_formatting_variations(spark):
    decoded = (
        spark.range(1)
        .select(wkt.shape_from_wkt(lit(" polygon(( 0 0,1e0\t0 ,\n.5  +1.,0 0 ) ) ")))
        .first()[0]
    )
    assert to_vertex_tuples(decoded) == [[ring((0, 0), (1, 0), (0.5, 1))]]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "POINT (1 2)",
        "POLYGON EMPTY",
        "POLYGON ((0 0, 1 0, 0 1))",
        "POLYGON ((0 0, 1 0, 0 1, 2 2))",
        "POLYGON ((0 0 0))",
    ],
)
def test_rejects_invalid_or_unsupported_wkt(spark, text):
    with pytest.raises(PySparkException, match="not the well-known text"):
        make_df(spark, "text string", [(text,)]).select(
            wkt.shape_from_wkt(col("text"))
        ).collect()


def test_points_round_trip_through_wkt(spark):
    coords = [None, (-97.5, 30.0), (0.1 + 0.2, -1e-300), (1e300, 1 / 3)]
    points = make_df(spark, f"geom {POINT_TYPE}", [(point,) for point in coords])
    text = wkt.point_to_wkt(col("geom"))
    decoded = collect_sorted(
        points.select(wkt.point_from_wkt(text), text, wkt.point_to_wkt(col("geom"), 7))
    )
    assert [row[0] for row in decoded] == coords
    assert [row[1:] for row in decoded[:2]] == [
        (None, None),
        ("POINT (-97.5 30.0)", "POINT (-97.5000000 30.0000000)"),
    ]


def test_geojson_orients_shells_counterclockwise_and_holes_clockwise(spark):
    feature_json = evaluate_on_shape(
        spark,
        HOLED_MULTIPOLYGON,
        lambda geom: geojson.feature(
            geojson.shape_to_geojson(geom), lit('a "b"').alias("name")
        ),
    )
    expected = [
        [rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)[::-1]],
        HOLED_MULTIPOLYGON[1],
    ]
    feature = json.loads(feature_json)
    assert (feature["type"], feature["properties"], feature["geometry"]["type"]) == (
        "Feature",
        {"name": 'a "b"'},
        "MultiPolygon",
    )
    assert to_vertex_tuples(feature["geometry"]["coordinates"]) == expected
    assert (
        to_vertex_tuples(
            spark.range(1)
            .select(geojson.shape_from_feature(lit(feature_json)))
            .first()[0]
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n_corners", "kind"), [(1, "Point"), (2, "LineString"), (3, "Polygon")]
)
def test_degenerate_outlines_are_valid_geojson(spark, n_corners, kind):
    text = evaluate_on_shape(
        spark,
        HOLED_MULTIPOLYGON,
        lambda geom: geojson.outline_to_geojson(F.slice(geom[1][0], 1, n_corners)),
    )
    assert json.loads(text)["type"] == kind
