"""Spatial jobs on raw address points, independent of the address text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rollgap.functions.geometry import (
    LONLAT_BOUNDS,
    bounds,
    box,
    is_valid_lonlat,
    make_vertex,
)
from rollgap.functions.projection import STATE_GRID, WGS84
from rollgap.functions.wkt import point_from_wkt, point_to_wkt
from rollgap.operators import nearest
from rollgap.operators.addresses import with_repaired_postcodes
from rollgap.operators.areas import AreaIndex
from rollgap.operators.geometry import set_srid, with_projected_coords, with_points
from rollgap.operators.radius import count_within_radius
from rollgap.plans.run import PipelineRun
from rollgap.runtime import repartition_small_scan
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.geo_tables import GeoTable, declare_geometry
from rollgap.sources.shapefile_source import field_names
from rollgap.sources.shapefiles import read_shapefiles, write_point_shapefiles


def _has_valid_coordinates() -> Column:
    return is_valid_lonlat(col("oa_lon"), col("oa_lat"))


def _read_coordinates(run: PipelineRun) -> DataFrame:
    return run.inputs.table("address_points").select("row_id", "oa_lon", "oa_lat")


def project_address_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every address row with its point projected to the state grid in metres, or null for invalid coordinates."""
    run = PipelineRun(spark, data_dir, settings)
    projected_df = with_points(
        with_projected_coords(run.inputs.table("address_points")), "x", "y", STATE_GRID
    ).drop("x", "y")
    return run.store(
        "address_points_3081", declare_geometry(projected_df, "point", STATE_GRID)
    ).select("row_id", "geom.*")


def address_wkt_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every address row with its point as well-known text (WKT) for a spatial database, then parse it back."""
    run = PipelineRun(spark, data_dir, settings)
    is_finite = F.abs(col("oa_lon") + col("oa_lat")) < float("inf")
    points_df = with_points(run.raw_addresses, "oa_lon", "oa_lat")
    wkt_df = points_df.withColumn(
        "wkt", when(is_finite, point_to_wkt(col("geom")))
    ).drop("geom")
    parsed_df = run.store("addresses_wkt", wkt_df).withColumn(
        "geom", point_from_wkt(col("wkt"))
    )
    return parsed_df.selectExpr(
        "row_id", "srid", "wkt", "geom.x AS lon", "geom.y AS lat"
    )


def repair_postcodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a copy of the address table with postcodes from the containing ZIP areas, and return each row's outcome."""
    run = PipelineRun(spark, data_dir, settings)
    addresses_df = (
        run.inputs.table("address_points")
        .fillna("", ["oa_postcode"])
        .selectExpr("*", "oa_postcode AS old_postcode")
    )
    outcome_expr = """CASE
        WHEN n_areas = 0 THEN 'outside'
        WHEN oa_postcode = old_postcode THEN 'confirmed'
        WHEN old_postcode = '' THEN 'filled'
        ELSE 'replaced'
    END AS outcome"""
    repaired_df = run.store(
        "repaired_addresses", with_repaired_postcodes(addresses_df, run.zip_index)
    )
    return repaired_df.selectExpr(
        "row_id", "old_postcode", "oa_postcode AS new_postcode", "n_areas", outcome_expr
    )


def clip_to_districts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each address point to every selected district that contains it, including points on the boundary."""
    run = PipelineRun(spark, data_dir, settings)
    joined_df = run.district_index.join(
        _read_coordinates(run), "oa_lon", "oa_lat", include_border=True
    )
    return joined_df.select("row_id", "geoid", "oa_lon", "oa_lat")


def assign_precincts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each address point to every precinct that strictly contains it, in state grid coordinates."""
    run = PipelineRun(spark, data_dir, settings)
    joined_df = run.precinct_index.join(
        with_projected_coords(_read_coordinates(run)), "x", "y", include_border=False
    )
    return joined_df.select("row_id", "cntyvtd", "x", "y")


def count_close_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each point's neighbours within the masking distance, to show where one voter would mask several homes."""
    points_df = _read_coordinates(PipelineRun(spark, data_dir, settings)).filter(
        _has_valid_coordinates()
    )
    distinct_points_df = points_df.groupBy("oa_lon", "oa_lat").agg(
        count("*").alias("n_rows")
    )
    neighbour_counts_df = count_within_radius(
        with_projected_coords(distinct_points_df),
        settings.mask_metres,
        "n_near",
        weight="n_rows",
    )
    return points_df.join(neighbour_counts_df, ["oa_lon", "oa_lat"]).selectExpr(
        "row_id", "n_near - 1 AS n_within", "n_rows - 1 AS n_same_point"
    )


def core_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure local density as each point's core distance: the radius in degrees covering ``min_cluster_size`` points."""
    points_df = _read_coordinates(PipelineRun(spark, data_dir, settings)).filter(
        _has_valid_coordinates()
    )
    distances_df = nearest.with_core_distances(
        points_df, "row_id", "oa_lon", "oa_lat", settings.min_cluster_size
    )
    return distances_df.select("row_id", "core_distance")


def store_and_search_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the addresses into a searchable point table, and count its points in each district's bounding box.

    The initial load creates the table; incremental loads append only new rows. Rows with invalid coordinates are
    quarantined.
    """
    run = PipelineRun(spark, data_dir, settings)
    addresses_df = run.inputs.table("address_points")
    table = GeoTable(run.warehouse, "stored_points", "point", WGS84)
    run.store(
        "quarantine/unusable_points", addresses_df.filter(~_has_valid_coordinates())
    )
    if run.warehouse.exists(table.name):
        addresses_df = addresses_df.join(table.read(), "row_id", "left_anti")
    table.append(
        with_points(addresses_df.filter(_has_valid_coordinates()), "oa_lon", "oa_lat"),
        run.tag,
    )

    bboxes_df = run.inputs.layer("district").select(
        "geoid", *bounds(col("geom"), LONLAT_BOUNDS)
    )
    total_bounds = bboxes_df.select(
        F.min("min_lon"), F.min("min_lat"), F.max("max_lon"), F.max("max_lat")
    ).first()
    bbox_index = AreaIndex(
        set_srid(bboxes_df.withColumn("geom", box(*map(col, LONLAT_BOUNDS))), WGS84),
        "geoid",
        WGS84,
    )
    joined_df = bbox_index.join(
        table.search(*total_bounds).select("geom.*"), "x", "y", include_border=True
    )
    counts_df = joined_df.groupBy("geoid").agg(count("*").alias("n_points"))
    return bboxes_df.join(counts_df, "geoid", "left").fillna(0, ["n_points"])


def export_point_shapefiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all address rows as shapefiles for desktop GIS tools, and return the rows read back from those files."""
    run = PipelineRun(spark, data_dir, settings)
    text_columns = ["oa_number", "oa_street", "oa_unit", "oa_postcode"]
    point_col = when(
        _has_valid_coordinates(), make_vertex(col("oa_lon"), col("oa_lat"))
    )
    points_df = set_srid(
        repartition_small_scan(run.inputs.table("address_points")).select(
            "row_id", *text_columns, point_col.alias("geom")
        ),
        WGS84,
    )
    export_dir = run.warehouse.publish(
        "shapefiles/address_points",
        partial(write_point_shapefiles, points_df, srid=WGS84),
    )

    features_df, rejected_df = read_shapefiles(spark, export_dir)
    if corrupt_layer := rejected_df.first():
        raise OSError(
            f"{corrupt_layer.layer_name} was not written correctly: {corrupt_layer.reason}"
        )
    return features_df.selectExpr(
        "bigint(attributes.row_id) AS row_id",
        "geom[0][0][0].x AS lon",
        "geom[0][0][0].y AS lat",
        *(f"attributes.{name} AS {name}" for name in field_names(text_columns)),
    )
