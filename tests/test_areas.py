import math

import numpy as np
import pytest

from rollgap.functions.geometry import SHAPE_TYPE
from rollgap.operators.areas import AreaIndex
from rollgap.operators.overlap import compute_intersection_areas
from tests.brute_force import locate_point
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import make_df, make_points_df, rectangle, ring, collect_sorted


def random_star_ring(seed, centre, radius, n_vertices):
    """Return a random star-shaped ring, snapped to a 0.25 grid so that many test points lie exactly on it."""
    radii = np.random.default_rng(seed).uniform(0.5, 1, n_vertices) * radius
    angles = np.linspace(0, 2 * math.pi, n_vertices, endpoint=False)
    return ring(
        *np.round((centre + (radii * [np.cos(angles), np.sin(angles)]).T) * 4) / 4
    )


SHAPES = {
    "frame": [
        [rectangle(-8, -8, 8, 8), rectangle(-4, -4, 4, 4)],
        [rectangle(-1, -1, 1, 1)],
    ],
    "notched": [[ring((0, 0), (16, 0), (16, 16), (8, 1), (0, 16))]],
    "corner to corner": [[rectangle(10, -10, 12, -8)], [rectangle(12, -8, 14, -6)]],
    "sliver": [[ring((-16, -16), (16, 15.5), (16, 16))]],
    "jagged": [
        [random_star_ring(1, (0, 0), 16, 60), random_star_ring(2, (0, 0), 4, 12)]
    ],
    "tiny": [[rectangle(2, 2, 2.25, 2.25)]],
    "flat": [[ring((-12, 12), (-6, 12), (-9, 12))]],
}
TEST_POINTS = [
    (x / 2, y / 2) for x in range(-34, 35, 2) for y in range(-34, 35)
] + SHAPES["jagged"][0][0]


def layer(spark, shapes, id_col="name", srid=3081):
    return make_df(
        spark,
        f"{id_col} string, geom {SHAPE_TYPE}, srid int",
        [(*item, srid) for item in shapes.items()],
    )


@pytest.fixture(scope="module")
def located():
    return [
        (point_id, name, locate_point(point, shape))
        for point_id, point in enumerate(TEST_POINTS)
        for name, shape in SHAPES.items()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 30])
def test_spatial_join_matches_exact_brute_force(spark, located, broadcast_bytes):
    index = AreaIndex(layer(spark, SHAPES), "name", 3081, broadcast_bytes)
    points = make_points_df(spark, TEST_POINTS)
    for include_border, matching_locations in (
        (True, {"inside", "border"}),
        (False, {"inside"}),
    ):
        joined = index.join(points, "x", "y", include_border=include_border)
        assert collect_sorted(joined, "id", "name") == sorted(
            row[:2] for row in located if row[2] in matching_locations
        )
    clipped = collect_sorted(index.clip(points, "x", "y", include_border=True), "id")
    assert clipped == sorted({row[:1] for row in located if row[2] != "outside"})


def test_null_and_non_finite_coordinates_match_no_area(spark):
    index = AreaIndex(
        layer(spark, {"disc": [[random_star_ring(3, (0, 0), 400, 400)]]}), "name", 3081
    )
    rows = [
        (None, 0.0),
        (0.0, None),
        (math.nan, math.nan),
        (math.inf, 0.0),
        (0.0, -math.inf),
        (0.0, 0.0),
    ]
    result = index.lookup(
        make_df(spark, "x double, y double", rows), "x", "y", include_border=True
    )
    assert collect_sorted(result, "areas") == [([],)] * 5 + [(["disc"],)]


def test_lookup_in_empty_layer_returns_no_areas(spark):
    index = AreaIndex(layer(spark, {}), "name", 3081)
    assert collect_sorted(
        index.lookup(make_points_df(spark, [(0, 0)]), "x", "y", include_border=True),
        "areas",
    ) == [([],)]


def test_rejects_layer_with_mismatched_srid(spark):
    with pytest.raises(Exception, match="expected a layer in SRID 3081, not 4326"):
        AreaIndex(layer(spark, SHAPES, srid=4326), "name", 3081)


@pytest.mark.parametrize("band_edges", [0.1, 32])
def test_intersection_areas_are_exact(spark, band_edges):
    def translate_shapes(shapes):
        return {
            name: [[[(x + 1e6, y + 9e5) for x, y in r] for r in p] for p in shape]
            for name, shape in shapes.items()
        }

    parcels = {
        "across the hole": [[rectangle(-6, 2, 6, 3)[::-1]]],
        "in the hole": [[rectangle(-3, -3, -2, -2)]],
        "touching": [[rectangle(-10, -8, -8, 8)]],
        "slanted": [[ring((6, -10), (10, -6), (6, -6))]],
        "with a hole": [[rectangle(-3, -3, 0, 0), rectangle(-1, -1, -0.5, -0.5)]],
    }
    regions = layer(spark, translate_shapes({"frame": SHAPES["frame"]}), "r")
    result = compute_intersection_areas(
        layer(spark, translate_shapes(parcels)), "name", regions, "r", band_edges
    )
    assert dict(collect_sorted(result, "name", "common_area")) == pytest.approx(
        {"across the hole": 4, "slanted": 4, "with a hole": 0.75}
    )


def test_intersections_with_triangular_tiling_sum_to_polygon_area(spark, either_join):
    stars = {
        f"star {seed}": [[random_star_ring(seed, (seed, -seed), 6, 17)]]
        for seed in range(4)
    }
    tiles = {
        f"{x} {y} {corner}": [[ring((x, y), corner, (x + 3, y + 3))]]
        for x in range(-12, 12, 3)
        for y in range(-12, 12, 3)
        for corner in ((x + 3, y), (x, y + 3))
    }
    split_areas, unsplit_areas = (
        {(row.name, row.r): row.common_area for row in result.collect()}
        for result in (
            compute_intersection_areas(
                layer(spark, stars), "name", layer(spark, tiles, "r"), "r", n
            )
            for n in (0.3, 100)
        )
    )
    assert split_areas == pytest.approx(unsplit_areas)
    for name, [[shell]] in stars.items():
        x, y = np.array(shell).T
        area = abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
        assert sum(
            overlap
            for (star_name, _), overlap in split_areas.items()
            if star_name == name
        ) == pytest.approx(area)


@without_broadcasts
@pytest.mark.parametrize("sides", [[40], [40, 400], [40, 400, 4000]])
def test_points_are_shuffled_once_per_grid_with_few_large_grids(
    spark, either_join, sides
):
    index = AreaIndex(
        layer(spark, {str(side): [[rectangle(0, 0, side, side)]] for side in sides}),
        "name",
        3081,
        0,
    )
    coords = [
        (1.0, 1.0),
        (1.0, 1.0),
        (50.0, 1.0),
        (-1.0, 1.0),
        (None, 1.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
    ]
    points = make_df(
        spark,
        "id int, x double, y double",
        [(n, *point) for n, point in enumerate(coords)],
    )
    joined = index.join(points, "x", "y", include_border=False)
    assert len(sides) > 2 or len(find_shuffles_with_columns(joined, "x", "y")) == len(
        sides
    )
    assert collect_sorted(joined, "id", "name") == [
        (n, str(side)) for n in range(3) for side in sides if coords[n][0] < side
    ]
