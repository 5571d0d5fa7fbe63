"""Jobs that depend only on the voter files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_estimate,
    lit,
    median,
)

from rollgap.operators.ordering import with_row_index
from rollgap.operators.sketches import distinct_sketch, estimate_heavy_hitters
from rollgap.operators.voters import (
    PERSON_ID,
    RECENCY_ORDER,
    find_address_changes,
    get_latest_records,
    plausible_age,
)
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.schemas import VOTER_FIELDS

SLICE_ROWS = 1000

# An address is a heavy hitter if it accounts for at least one in this many voter records.
HEAVY_HITTER_ONE_IN = 10_000


def prepare_voters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store all voter records in one table with address keys, unit flag and precinct key, and count them per file."""
    run = PipelineRun(spark, data_dir, settings, keep=["prepared_voters"])
    run.store(
        "reports/voters_per_file",
        run.prepared_voters.groupBy("source_file").agg(count("*").alias("n_rows")),
    )
    run.report("prepare_voters", **run.counts("prepared_voters"))
    key_cols = [
        "vf_street_address",
        "vf_street_address_no_prefix",
        "vf_street_address_no_type",
    ]
    return run.prepared_voters.select(
        "record_id",
        PERSON_ID,
        *key_cols,
        "vf_residential",
        "vf_multi_unit",
        "vf_cntyvtd",
    )


def union_distinct_voters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate records across all voter files and store each with its source row and file counts."""
    run = PipelineRun(spark, data_dir, settings)
    counts = count("*").alias("n_records"), count_distinct("source_file").alias(
        "n_files"
    )
    return run.store(
        "distinct_voters", run.inputs.voters().groupBy(*VOTER_FIELDS).agg(*counts)
    )


def index_voter_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index the records within each file and assign them to slices of ``SLICE_ROWS`` for pagination and delivery."""
    records_df = (
        PipelineRun(spark, data_dir, settings)
        .inputs.voters()
        .select("record_id", "source_file")
    )
    indexed_df = with_row_index(records_df, ["source_file"], ["record_id"])
    return indexed_df.selectExpr("*", f"row_index DIV {SLICE_ROWS} AS slice_no")


def voter_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per voter address key, with record, person and unit counts and a multi-unit flag."""
    voters_df = PipelineRun(spark, data_dir, settings).keyed_voters
    return voters_df.groupBy("vf_street_address").agg(
        count("*").alias("n_records"),
        count_distinct(PERSON_ID).alias("n_people"),
        expr("count(DISTINCT nullif(vf_aptno, '')) AS n_units"),
        expr("bool_or(vf_multi_unit = 'y') AS multi_unit"),
    )


def precinct_voter_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sex, housing and age statistics per precinct, using only each person's latest record."""
    voters_df = PipelineRun(spark, data_dir, settings).prepared_voters.withColumn(
        "age", plausible_age(col("vf_age"))
    )
    profile_cols = ["vf_cntyvtd", "vf_street_address", "vf_sex", "vf_multi_unit", "age"]
    latest_df = get_latest_records(
        voters_df.select(PERSON_ID, *RECENCY_ORDER, *profile_cols)
    )
    return (
        latest_df.filter("vf_cntyvtd IS NOT NULL")
        .groupBy("vf_cntyvtd")
        .agg(
            count("*").alias("n_people"),
            count_distinct("vf_street_address").alias("n_addresses"),
            expr("count_if(vf_sex = 'F') AS n_female"),
            expr("count_if(vf_sex = 'M') AS n_male"),
            expr("count_if(vf_multi_unit = 'y') AS n_multi_unit"),
            avg("age").alias("mean_age"),
            median("age").alias("median_age"),
        )
    )


def voter_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each person's address changes. The stale record makes the previous address appear registered."""
    return find_address_changes(
        PipelineRun(spark, data_dir, settings).keyed_voters
    ).selectExpr(
        "record_id",
        PERSON_ID,
        "previous.vf_street_address AS old_key",
        "vf_street_address AS new_key",
        "updated_at",
        "previous.source_file != source_file AS changed_file",
    )


def approx_distinct_voter_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct address and person counts per county, and overall by merging the county HLL sketches."""
    voters_df = PipelineRun(spark, data_dir, settings).keyed_voters
    county_sketches_df = materialize(
        voters_df.groupBy("vf_countyname").agg(
            count("*").alias("n_records"),
            distinct_sketch("vf_street_address").alias("addresses"),
            distinct_sketch(PERSON_ID).alias("people"),
        )
    )
    overall_df = county_sketches_df.selectExpr(
        "'all' AS grain",
        "'' AS vf_countyname",
        "coalesce(sum(n_records), 0) AS n_records",
        "hll_union_agg(addresses) AS addresses",
        "hll_union_agg(people) AS people",
    )
    return overall_df.unionByName(
        county_sketches_df.withColumn("grain", lit("county"))
    ).select(
        "grain",
        "vf_countyname",
        "n_records",
        hll_sketch_estimate("addresses").alias("approx_addresses"),
        hll_sketch_estimate("people").alias("approx_people"),
    )


def approx_crowded_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter voter address keys, such as mail drops, without shuffling all keys.

    Returns every key with at least ``1 / HEAVY_HITTER_ONE_IN`` of the records and none below half that threshold.
    Counts are underestimated by at most half the threshold.
    """
    voters_df = PipelineRun(spark, data_dir, settings).keyed_voters
    estimates_df = estimate_heavy_hitters(
        voters_df, "vf_street_address", 2 * HEAVY_HITTER_ONE_IN
    )
    heavy_hitters_df = estimates_df.filter(
        col("estimate") * (2 * HEAVY_HITTER_ONE_IN) >= voters_df.count()
    )
    return heavy_hitters_df.withColumnRenamed("estimate", "approx_records")
