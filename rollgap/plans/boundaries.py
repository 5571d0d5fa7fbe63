"""Jobs that process the ZIP, district and precinct boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, least, lit, size, try_divide

from rollgap.functions import geojson, geometry
from rollgap.functions.geometry import LONLAT_BOUNDS
from rollgap.functions.projection import STATE_GRID, WGS84
from rollgap.functions.wkt import shape_from_wkt, shape_to_wkt
from rollgap.operators.geometry import reproject
from rollgap.operators.overlap import compute_intersection_areas
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize, get_parallelism, union_all
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.geo_tables import declare_geometry
from rollgap.sources.schemas import LAYER_IDS

BOUNDARY_TABLES = tuple(f"{layer}_boundaries" for layer in LAYER_IDS)


def _named(layer: str, features: DataFrame) -> DataFrame:
    return features.selectExpr(
        f"'{layer}' AS layer", f"{LAYER_IDS[layer]} AS feature_id", "geom", "srid"
    )


def _load_source_features(run: PipelineRun) -> DataFrame:
    """Load the raw features of all three layers, repartitioned because there are few rows with many vertices each."""
    features = union_all(_named(layer, run.inputs.layer(layer)) for layer in LAYER_IDS)
    return features.repartition(get_parallelism(run.spark), "layer", "feature_id")


def prepare_boundaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the three boundary layers in longitude and latitude, and return a summary of each feature.

    The job fails if a precinct is not a single polygon.
    """
    stored_layers = PipelineRun(spark, data_dir, settings, keep=BOUNDARY_TABLES).need(
        *BOUNDARY_TABLES
    )
    geom = col("geom")
    return union_all(map(_named, LAYER_IDS, stored_layers)).select(
        "layer",
        "feature_id",
        "srid",
        geometry.geometry_type(geom).alias("kind"),
        geometry.hole_count(geom).alias("n_holes"),
        size(geometry.vertices(geom)).alias("n_vertices"),
        *geometry.bounds(geom, LONLAT_BOUNDS),
    )


def measure_boundaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all layers projected to the state grid, and return each feature's bounds, area and perimeter in metres."""
    run = PipelineRun(spark, data_dir, settings)
    projected = declare_geometry(
        reproject(_load_source_features(run), STATE_GRID), "multipolygon", STATE_GRID
    )
    geom = col("geom")
    return run.store("boundaries_3081", projected).select(
        "layer",
        "feature_id",
        *geometry.bounds(geom),
        geometry.area(geom).alias("area_m2"),
        geometry.perimeter(geom).alias("border_m"),
    )


def boundary_wkt_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all layers as WKT for external tools, then parse it back and return vertex counts and bounds."""
    run = PipelineRun(spark, data_dir, settings)
    geom = col("geom")
    stored = run.store(
        "boundaries_wkt",
        _load_source_features(run).withColumn("wkt", shape_to_wkt(geom)).drop("geom"),
    )
    decoded = stored.withColumn("geom", shape_from_wkt(col("wkt")))
    return decoded.select(
        *stored.columns,
        size(geometry.vertices(geom)).alias("n_vertices"),
        *geometry.bounds(geom),
    )


def write_layer_geojson(
    run: PipelineRun, name: str, layer: str, features: DataFrame
) -> str:
    """Export a longitude/latitude layer as newline-delimited GeoJSON, and return the output directory."""
    feature_json = geojson.feature(
        geojson.shape_to_geojson(col("geom")), "layer", "feature_id"
    )
    return run.warehouse.publish(
        name, _named(layer, features).select(feature_json).write.text, tag=run.tag
    )


def export_boundary_geojson(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the selected districts and all precincts as GeoJSON for a web map, and summarize each written feature."""
    run = PipelineRun(spark, data_dir, settings)
    layers = {
        "district": run.chosen_districts,
        "precinct": reproject(run.inputs.layer("precinct"), WGS84),
    }
    output_dirs = [
        write_layer_geojson(run, f"geojson/{layer}", layer, features)
        for layer, features in layers.items()
    ]
    metadata_schema = "properties struct<layer:string,feature_id:string>, geometry struct<type:string>"
    line, geom = col("value"), col("geom")
    parsed = spark.read.text(output_dirs).withColumns(
        {
            "head": from_json(line, metadata_schema),
            "geom": geojson.shape_from_feature(line),
        }
    )
    return parsed.select(
        "head.properties.*",
        col("head.geometry.type").alias("geometry_type"),
        size(geometry.rings(geom)).alias("n_rings"),
        size(geometry.vertices(geom)).alias("n_positions"),
        line.alias("feature"),
    )


def precinct_district_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each precinct's area within each district, which indicates voter file coverage."""
    inputs = PipelineRun(spark, data_dir, settings).inputs
    precincts = inputs.layer("precinct")
    districts = reproject(inputs.layer("district"), STATE_GRID)
    areas = materialize(
        precincts.select("cntyvtd", geometry.area(col("geom")).alias("area"))
    )
    intersections = compute_intersection_areas(
        precincts, "cntyvtd", districts, "geoid"
    ).join(areas, "cntyvtd")
    share = try_divide("common_area", "area")
    return intersections.filter(share > 0).select(
        "cntyvtd", "geoid", least(share, lit(1.0)).alias("area_share")
    )
