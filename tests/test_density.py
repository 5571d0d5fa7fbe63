import numpy as np
import pytest

from rollgap.functions.colour import JET
from rollgap.operators import density
from tests.tables import make_df, make_points_df, collect_sorted


def dense_heat_map(xy, shape, sigma):
    counts = np.histogram2d(xy[:, 1], xy[:, 0], bins=shape)[0]
    radius = int(4 * sigma + 0.5)
    kernel = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2 * sigma**2))
    surface = np.log(np.maximum(counts, 1))
    for axis in (0, 1):
        surface = np.apply_along_axis(
            lambda v: np.convolve(
                np.pad(v, radius, "edge"), kernel / kernel.sum(), "valid"
            ),
            axis,
            surface,
        )
    return counts, surface


@pytest.mark.parametrize(
    ("shape", "sigma"), [((30, 45), 1.5), ((3, 2), 1.3), ((1, 20), 1.5)]
)
def test_heat_map_matches_dense_reference_including_edges(spark, shape, sigma):
    xy = np.concatenate(
        [
            np.random.default_rng(1).integers(0, 31, (900, 2)) / 10,
            [(0, 0)] * 9,
            [(3, 3)] * 4,
        ]
    )
    points = make_points_df(spark, xy)
    grid = density.build_covering_grid(points, "x", "y", *shape)
    result = np.array(
        collect_sorted(
            density.fill_missing_cells(
                density.heat_map(points, "x", "y", grid, sigma), grid
            )
        )
    )
    counts, surface = dense_heat_map(xy, shape, sigma)
    np.testing.assert_array_equal(result[:, 2], counts.ravel())
    np.testing.assert_allclose(result[:, 3], surface.ravel(), rtol=1e-12)


def test_grid_for_single_location_expands_to_unit_square(spark):
    points = make_points_df(spark, [(-97, 30)] * 10)
    grid = density.build_covering_grid(points, "x", "y", 21, 21)
    assert grid.description() == {
        "west": -97.5,
        "east": -96.5,
        "south": 29.5,
        "north": 30.5,
        "n_rows": 21,
        "n_cols": 21,
    }
    centre = density.heat_map(points, "x", "y", grid, 1.5).filter("n > 0").first()
    assert centre == pytest.approx((10, 10, 10, 0.162878), abs=1e-6)


def test_colourize_interpolates_ramps_and_clamps_high_values(spark):
    cells = make_df(spark, "density double", [(step / 256,) for step in range(300)])
    result = np.array(
        collect_sorted(density.colourize(cells), "colour_index", *JET, "alpha")
    )
    assert result[:, 0].tolist() == [min(step, 255) for step in range(300)] and set(
        result[:, 4]
    ) == {1}
    for channel, ramp in enumerate(JET.values(), start=1):
        np.testing.assert_allclose(
            result[:, channel], np.interp(result[:, 0] / 255, *zip(*ramp)), atol=1e-15
        )


def test_georeferenced_grid_is_north_up(spark):
    grid = density.Grid(rows=density.Axis(30, 32, 4), cols=density.Axis(-98, -97, 2))
    georeferenced = density.georeference(
        make_df(spark, "grid_row int, grid_col int", [(3, 1)]), grid
    )
    assert collect_sorted(georeferenced) == [(3, 1, 0, 1, -97.5, -97, 31.5, 32)]


def test_constant_density_scales_to_zero(spark):
    assert (
        collect_sorted(
            density.with_scaled_density(make_df(spark, "density double", [(2.0,)] * 2))
        )
        == [(2, 0)] * 2
    )
    assert collect_sorted(
        density.with_scaled_density(
            make_df(spark, "density double", [(1.0,), (2.0,), (5.0,)])
        )
    ) == [
        (1, 0),
        (2, 0.25),
        (5, 1),
    ]
