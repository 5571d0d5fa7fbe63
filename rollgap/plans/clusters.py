"""Jobs that find and summarize spatial clusters of unregistered homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollgap.functions import geojson
from rollgap.functions.projection import STATE_GRID
from rollgap.operators import cluster_stats
from rollgap.operators.clustering import NOISE_LABEL
from rollgap.operators.hulls import convex_hulls
from rollgap.operators.radius import cluster_dbscan
from rollgap.operators.spanning_tree import build_reachability_mst
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.shapefiles import write_point_shapefiles


def export_labelled_homes(run: PipelineRun) -> None:
    """Write the labelled homes as shapefiles, unless this run has already written them."""
    name = "shapefiles/labelled_homes"
    homes = run.labelled_homes
    if not run.has_stored(name):
        run.warehouse.publish(
            name,
            lambda path: write_point_shapefiles(homes, path, STATE_GRID),
            tag=run.tag,
        )


def cluster_unregistered_homes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all unregistered homes with HDBSCAN on longitude/latitude, and write them as a table and as shapefiles.

    Each cluster is labelled with its lowest ``row_id``; -1 marks noise.
    """
    run = PipelineRun(
        spark, data_dir, settings, keep=["unregistered_homes", "labelled_homes"]
    )
    export_labelled_homes(run)
    return run.labelled_homes.select(
        "row_id", "cntyvtd", "oa_lon", "oa_lat", "hdb_labels"
    )


def cluster_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cluster's home count, centroid and most common precinct."""
    clustered = PipelineRun(spark, data_dir, settings).labelled_homes.filter(
        col("hdb_labels") != NOISE_LABEL
    )
    precinct_totals = clustered.groupBy("hdb_labels", "cntyvtd").agg(
        count("*").alias("n"),
        F.sum("oa_lon").alias("lon"),
        F.sum("oa_lat").alias("lat"),
    )
    return precinct_totals.groupBy("hdb_labels").agg(
        expr("sum(n) AS n_homes"),
        expr("sum(lon) / sum(n) AS mean_lon"),
        expr("sum(lat) / sum(n) AS mean_lat"),
        expr("count(*) AS n_precincts"),
        expr("min_by(cntyvtd, struct(-n, cntyvtd)) AS main_cntyvtd"),
        expr(f"sum(n) > {settings.large_cluster} AS is_large"),
    )


def cluster_size_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the clustering in one row: labels, noise, largest and large clusters, and size mean and spread."""
    return cluster_stats.summarize_cluster_sizes(
        PipelineRun(spark, data_dir, settings).labelled_homes, settings.large_cluster
    )


def cluster_size_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a histogram of cluster sizes, with the bin count derived from the data."""
    return cluster_stats.size_histogram(
        cluster_stats.cluster_sizes(
            PipelineRun(spark, data_dir, settings).labelled_homes
        )
    )


def cluster_outlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export each cluster's convex hull as GeoJSON, and return its vertices counter-clockwise from the westernmost."""
    run = PipelineRun(spark, data_dir, settings)
    clustered = run.labelled_homes.filter(col("hdb_labels") != NOISE_LABEL)
    hulls = materialize(convex_hulls(clustered, "hdb_labels", "oa_lon", "oa_lat"))
    features = hulls.select(
        geojson.feature(geojson.outline_to_geojson(col("corners")), "hdb_labels")
    )
    run.warehouse.publish("geojson/cluster_outlines", features.write.text, tag=run.tag)
    vertices = hulls.selectExpr(
        "hdb_labels", "posexplode(corners) AS (vertex_no, corner)"
    )
    return vertices.selectExpr(
        "hdb_labels", "vertex_no", "corner.x AS lon", "corner.y AS lat"
    )


def reachability_spanning_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the minimum spanning tree of eligible homes. Cutting it at a weight yields the clusters at that density."""
    homes = PipelineRun(
        spark, data_dir, settings, keep=["eligible_homes"]
    ).eligible_homes
    tree = build_reachability_mst(
        homes, "row_id", "oa_lon", "oa_lat", settings.min_cluster_size
    )
    return tree.selectExpr("a AS row_id_a", "b AS row_id_b", "weight")


def clusters_at_radius(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metres: float = 100.0,
) -> DataFrame:
    """Cluster the eligible homes with DBSCAN, requiring ``min_cluster_size`` homes within a radius of ``metres``."""
    homes = PipelineRun(
        spark, data_dir, settings, keep=["eligible_homes"]
    ).eligible_homes.select("row_id", "x", "y")
    return cluster_dbscan(homes, "row_id", metres, settings.min_cluster_size).drop(
        "x", "y"
    )
