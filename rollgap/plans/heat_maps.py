"""Jobs that aggregate points into density grids and map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollgap.functions.projection import web_tile
from rollgap.operators import density
from rollgap.operators.density import CELL_KEY
from rollgap.plans.boundaries import write_layer_geojson
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize
from rollgap.settings import DEFAULTS, Settings

STATE_ZOOM, STREET_ZOOM = 7, 16


def store_heat_map(run: PipelineRun) -> DataFrame:
    """Write the grid's bounds and size, and return the heat map cells. Expects a run that persists the cells."""
    run.warehouse.publish_json(
        "heat_map_bounds", run.heat_map_grid.description(), tag=run.tag
    )
    return run.heat_map_cells


def unregistered_heat_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the smoothed log count of eligible homes per cell. The output is sparse: missing cells are zero."""
    return store_heat_map(
        PipelineRun(
            spark, data_dir, settings, keep=["eligible_homes", "heat_map_cells"]
        )
    )


def heat_map_overlay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the heat map as a web map overlay: coloured north-up cells, their bounds, and the districts."""
    run = PipelineRun(spark, data_dir, settings, keep=["eligible_homes"])
    pixels = density.colourize(
        density.georeference(run.heat_map_cells, run.heat_map_grid)
    )
    run.warehouse.publish_json(
        "overlay/bounds", run.heat_map_grid.description(), tag=run.tag
    )
    write_layer_geojson(run, "overlay/districts", "district", run.chosen_districts)
    return run.store("overlay/cells", pixels.drop(*run.heat_map_cells.columns))


def projected_heat_map(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    size: int = 100,
    sigma: float = 1.3,
) -> DataFrame:
    """Build a coarse, dense heat map of eligible homes on the state grid, scaled to [0, 1] for plotting."""
    homes = PipelineRun(
        spark, data_dir, settings, keep=["eligible_homes"]
    ).eligible_homes
    grid = density.build_covering_grid(homes, "x", "y", size, size)
    cells = density.heat_map(homes, "x", "y", grid, sigma)
    return density.with_scaled_density(
        materialize(
            cells if homes.isEmpty() else density.fill_missing_cells(cells, grid)
        )
    )


def address_density_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all address points in the selected districts per grid cell, as a baseline for the heat map."""
    run = PipelineRun(spark, data_dir, settings)
    coordinates = run.inputs.table("address_points").selectExpr(
        "oa_lon AS x", "oa_lat AS y"
    )
    points = materialize(
        run.district_index.clip(coordinates, "x", "y", include_border=True)
    )
    grid = density.build_covering_grid(
        points, "x", "y", settings.grid_rows, settings.grid_cols
    )
    cells = density.georeference(density.density_grid(points, "x", "y", grid), grid)
    return cells.select(*CELL_KEY, "n", "log_n", "west", "south")


def home_map_tiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the count and centroid of eligible homes per web map tile, at every zoom from state to street level."""
    run = PipelineRun(spark, data_dir, settings)
    tile_x, tile_y = web_tile(col("oa_lon"), col("oa_lat"), STREET_ZOOM)
    max_zoom_tiles = run.eligible_homes.groupBy(
        tile_x.alias("tile_x"), tile_y.alias("tile_y")
    ).agg(
        count("*").alias("n"),
        F.sum("oa_lon").alias("lon"),
        F.sum("oa_lat").alias("lat"),
    )
    ancestor_coords = (
        expr(f"shiftright({axis}, {STREET_ZOOM} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    )
    tiles = (
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({STATE_ZOOM}, {STREET_ZOOM})) AS zoom"
        )
        .groupBy("zoom", *ancestor_coords)
        .agg(
            *map(
                expr,
                (
                    "sum(n) AS n_homes",
                    "sum(lon) / sum(n) AS mean_lon",
                    "sum(lat) / sum(n) AS mean_lat",
                ),
            )
        )
    )
    return run.store("home_map_tiles", tiles, "zoom")
