"""Jobs that clean the address files and report on the cleaning results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from rollgap.functions.geometry import is_valid_lonlat
from rollgap.operators.addresses import (
    ADDRESS_COLUMNS,
    invalid_reason,
    find_suffix_streets,
)
from rollgap.operators.components import connected_components, relabel
from rollgap.operators.geometry import with_projected_coords
from rollgap.operators.radius import link_within_radius
from rollgap.operators.skew import skew_join
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize
from rollgap.settings import DEFAULTS, Settings

ADDRESS_TABLES = ("valid_addresses", "distinct_addresses", "prepared_addresses")


def prepare_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the clean address table: validate, assign ZIPs from polygons, deduplicate by key, drop truncated streets.

    Also writes the valid and deduplicated rows with all source columns, and reports each step's row count.
    """
    run = PipelineRun(spark, data_dir, settings, keep=ADDRESS_TABLES)
    run.report("prepare_addresses", **run.counts("raw_addresses", *ADDRESS_TABLES))
    return run.prepared_addresses.select(ADDRESS_COLUMNS)


def prepare_addresses_script_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run ``prepare_addresses`` with the ``script`` rules, whose keys keep the source postcode and the word HIGHWAY."""
    return prepare_addresses(spark, data_dir, replace(settings, rules="script"))


def profile_address_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each address file: invalid row counts by reason, missing value counts, and the bounding box.

    Invalid rows are written to a quarantine table.
    """
    run = PipelineRun(spark, data_dir, settings)
    validated = run.inputs.addresses().withColumn("reason", invalid_reason())
    run.store("quarantine/invalid_addresses", validated.filter("reason IS NOT NULL"))
    reason = col("reason")
    has_valid_coords = is_valid_lonlat(col("oa_lon"), col("oa_lat"))
    lon = when(has_valid_coords, col("oa_lon"))
    lat = when(has_valid_coords, col("oa_lat"))
    return validated.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count_if(reason == "no_number").alias("n_no_number"),
        count_if(reason == "zero_number").alias("n_zero_number"),
        count_if(reason == "no_street").alias("n_no_street"),
        count_if(reason.isNull()).alias("n_valid"),
        count_if(col("oa_postcode") == "").alias("n_no_postcode"),
        count_if(~has_valid_coords).alias("n_no_point"),
        F.min(lon).alias("min_lon"),
        F.min(lat).alias("min_lat"),
        F.max(lon).alias("max_lon"),
        F.max(lat).alias("max_lat"),
    )


def duplicate_address_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each duplicated key: the retained row, the row, file and unit counts, and the spread of its points."""
    valid = with_projected_coords(
        PipelineRun(spark, data_dir, settings).valid_addresses
    )
    groups = valid.groupBy("oa_street_address").agg(
        F.min("row_id").alias("kept_row_id"),
        count("*").alias("n_rows"),
        count_distinct("source_file").alias("n_files"),
        expr("count(DISTINCT nullif(oa_unit, '')) AS n_units"),
        expr("hypot(max(x) - min(x), max(y) - min(y)) AS spread_m"),
    )
    return groups.filter("n_rows > 1")


def shorter_street_removals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the addresses dropped for a truncated street name, each with its replacement.

    ``whole_words`` is false when the common suffix starts mid-word, as with ``OAK ST`` in ``CLOAK ST``; those
    removals are likely false positives.
    """
    removed = find_suffix_streets(
        PipelineRun(spark, data_dir, settings).distinct_addresses
    )
    whole_words = "endswith(kept_street, ' ' || oa_street) AS whole_words"
    address_cols = ["row_id", "oa_number", "oa_postcode", "oa_street"]
    return removed.selectExpr(*address_cols, "kept_row_id", "kept_street", whole_words)


def address_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve clean addresses that refer to the same place into entities, each identified by its lowest ``row_id``.

    Two addresses are linked if their keys differ only in case, or if they have the same house number and lie within
    the masking distance. Links are transitive.
    """
    prepared = with_projected_coords(
        PipelineRun(spark, data_dir, settings).prepared_addresses
    )
    addresses = materialize(
        prepared.selectExpr(
            "row_id", "upper(oa_street_address) AS key", "oa_number", "x", "y"
        )
    )
    duplicate_keys = (
        addresses.groupBy("key")
        .agg(F.min("row_id").alias("dst"), count("*").alias("n"))
        .filter("n > 1")
    )
    key_edges = skew_join(addresses, duplicate_keys, ["key"]).selectExpr(
        "row_id AS src", "dst"
    )
    proximity_edges = link_within_radius(
        addresses, "row_id", settings.mask_metres, by=["oa_number"]
    )
    labels = connected_components(key_edges.unionByName(proximity_edges))
    sizes = labels.groupBy(col("component").alias("entity_id")).agg(
        count("*").alias("entity_size")
    )
    entities = relabel(
        addresses.selectExpr("row_id", "row_id AS entity_id"), labels, "entity_id"
    )
    with_sizes = skew_join(entities, sizes, ["entity_id"], "left")
    return with_sizes.selectExpr(
        "row_id", "entity_id", "coalesce(entity_size, 1) AS entity_size"
    )


def zip_precinct_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clean addresses per ZIP and precinct pair, with weights for apportioning counts in either direction."""
    prepared, precincts = PipelineRun(spark, data_dir, settings).need(
        "prepared_addresses", "precinct_index"
    )
    with_precinct = precincts.join(
        with_projected_coords(prepared), "x", "y", include_border=False
    )
    shares = pair_counts = materialize(
        with_precinct.groupBy("oa_postcode", "cntyvtd").agg(
            count("*").alias("n_addresses")
        )
    )
    for key, share_col in (
        ("oa_postcode", "share_of_zip"),
        ("cntyvtd", "share_of_precinct"),
    ):
        totals = pair_counts.groupBy(key).agg(F.sum("n_addresses").alias("total"))
        shares = shares.join(totals, key).selectExpr(
            *shares.columns, f"n_addresses / total AS {share_col}"
        )
    return shares
