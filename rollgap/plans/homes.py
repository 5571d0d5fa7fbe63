"""Main job that identifies homes without a registered voter, and its downstream reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    upper,
    when,
)

from rollgap.operators.addresses import invalid_reason
from rollgap.operators.geometry import with_projected_coords
from rollgap.operators.homes import with_delivery_status
from rollgap.operators.lookups import STATUS_COLUMNS
from rollgap.operators.membership import anti_join_keys
from rollgap.operators.nearest import with_nearest_neighbour
from rollgap.operators.ordering import top_per_key, with_rank_by_count
from rollgap.operators.turfs import split_into_turfs
from rollgap.operators.voters import PERSON_ID
from rollgap.plans.run import PipelineRun
from rollgap.runtime import run_concurrently, materialize
from rollgap.settings import DEFAULTS, Settings

SWEEP_DISTANCES_METRES = (5, 10, 15, 20, 30, 50, 100)

_HOME_COLUMNS = [
    "oa_street_address",
    "oa_postcode",
    "oa_lon",
    "oa_lat",
    "x",
    "y",
    *STATUS_COLUMNS,
]
_TAGGED_HOME_KEY = ["row_id", "cntyvtd"]


def proximity_mask(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the addresses without a matched voter, with ``join_mask`` set to 1 where a located voter is nearby."""
    run = PipelineRun(spark, data_dir, settings, keep=["masked_addresses"])
    return run.masked_addresses.select("row_id", "oa_street_address", "join_mask")


def eligible_homes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the addresses with no matched or nearby voter, excluding known non-residential, inactive or vacant ones."""
    run = PipelineRun(
        spark, data_dir, settings, keep=["masked_addresses", "eligible_homes"]
    )
    n_eligible = run.figures("eligible_homes")["n_rows"]
    run.report(
        "eligible_homes",
        masked=run.figures("masked_addresses")["n_masked"],
        remaining=n_eligible,
    )
    return run.eligible_homes.select("row_id", *_HOME_COLUMNS)


def unregistered_homes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write the homes without a registered voter, by precinct, from raw addresses, voters and boundaries.

    Voters are linked to the cleaned addresses by exact match, then by fuzzy match. Unmatched addresses are validated
    and unmatched voters are geocoded, using caches that persist across runs. Addresses that pass the proximity
    mask and the delivery status filter are tagged with each precinct that contains them.
    """
    run = PipelineRun(spark, data_dir, settings, keep=["unregistered_homes"])

    def compute_voter_metrics() -> dict[str, int]:
        # Distinct counts cannot be collected as observed metrics during a write.
        n_keys = run.voter_addresses.select("vf_street_address").distinct().count()
        return {
            "located_voters": run.figures("key_matches")["n_placed_records"],
            "voter_addresses": n_keys,
        }

    home_metrics, voter_metrics = run_concurrently(
        spark, lambda: run.figures("unregistered_homes"), compute_voter_metrics
    )
    run.report("unregistered_homes", **voter_metrics, homes=home_metrics["n_rows"])
    claim_columns = (
        ["claim_record_id", "claim_score"] if settings.keep_rejected_claims else []
    )
    return run.unregistered_homes.select(
        *_TAGGED_HOME_KEY, *_HOME_COLUMNS, *claim_columns
    )


def unregistered_homes_by_claim(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job, listing each home once per rejected fuzzy match, or once if it has none.

    ``claim_record_id`` and ``claim_score`` give the voter record and its similarity score for manual review.
    """
    return unregistered_homes(
        spark, data_dir, replace(settings, keep_rejected_claims=True)
    )


def _compare_rules(run: PipelineRun, rules: str) -> DataFrame:
    """Full outer join the homes of a run with those of a persisted variant using ``rules``, keeping both address keys."""
    variant_run = run.variant(rules, keep=("unregistered_homes",), rules=rules)
    default_df, variant_df = run_concurrently(
        run.spark,
        lambda: run.unregistered_homes,
        lambda: variant_run.unregistered_homes,
    )
    joined_df = default_df.selectExpr(
        *_TAGGED_HOME_KEY, "oa_street_address AS default_key"
    ).join(
        variant_df.selectExpr(*_TAGGED_HOME_KEY, f"oa_street_address AS {rules}_key"),
        _TAGGED_HOME_KEY,
        "full",
    )
    found_by = f"CASE WHEN {rules}_key IS NULL THEN 'default' WHEN default_key IS NULL THEN '{rules}' ELSE 'both' END"
    return joined_df.withColumn("found_by", expr(found_by))


def unregistered_homes_script_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the main job with a run using the ``script`` rules, labelling each home with the runs that found it."""
    return _compare_rules(PipelineRun(spark, data_dir, settings), "script")


def unregistered_homes_folded_case(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the main job with a run that upper-cases address keys first, labelling which runs found each home.

    By default, mixed-case source data misses the rewrite rules, deduplication and most fuzzy matches. Homes found
    only by the default run are the resulting false positives.
    """
    return _compare_rules(PipelineRun(spark, data_dir, settings), "folded")


def address_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each raw address row with the step that filtered it out, or ``unregistered`` if it passed every step."""
    run = PipelineRun(
        spark, data_dir, settings, keep=["selected_addresses", "judged_addresses"]
    )
    addresses_df = run.raw_addresses.select(
        "row_id", "source_file", invalid_reason().isNull().alias("is_valid")
    )
    outcome = coalesce(
        "outcome", when(col("is_valid"), "duplicate").otherwise("invalid")
    )
    outcomes_df = run.outcomes(addresses_df, ("distinct_addresses", "'shorter_street'"))
    return outcomes_df.select("row_id", "source_file", outcome.alias("outcome"))


def precinct_registration_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all precincts by unregistered home count, with counts of addresses, matched addresses and distinct voters."""
    run = PipelineRun(spark, data_dir, settings, keep=["selected_addresses"])
    homes_df, voters_df = run.need("unregistered_homes", "prepared_voters")
    voterless_df = run.voterless_addresses.selectExpr("row_id", "true AS voterless")
    addresses_df = with_projected_coords(
        run.selected_addresses.join(voterless_df, "row_id", "left")
    )
    in_precinct_df = run.precinct_index.join(
        addresses_df, "x", "y", include_border=False
    )
    is_matched = col("voterless").isNull()
    count_dfs = [
        in_precinct_df.groupBy("cntyvtd").agg(
            count("*").alias("n_addresses"), count_if(is_matched).alias("n_matched")
        ),
        homes_df.groupBy("cntyvtd").agg(count("*").alias("n_unregistered")),
        voters_df.groupBy(col("vf_cntyvtd").alias("cntyvtd")).agg(
            count_distinct(PERSON_ID).alias("n_voters")
        ),
    ]
    precincts_df = run.precinct_boundaries.select("cntyvtd")
    for count_df in count_dfs:
        precincts_df = precincts_df.join(count_df, "cntyvtd", "left")
    shares_df = precincts_df.fillna(0).selectExpr(
        "*", "try_divide(n_unregistered, n_addresses) AS unregistered_share"
    )
    return with_rank_by_count(materialize(shares_df), "n_unregistered")


def top_streets_per_precinct(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 5
) -> DataFrame:
    """Return the streets with the most unregistered homes in each precinct, with mean coordinates for canvassers."""
    homes_df = PipelineRun(spark, data_dir, settings).unregistered_homes
    streets_df = homes_df.groupBy(
        "cntyvtd", upper("oa_street").alias("street"), "oa_postcode"
    ).agg(
        count("*").alias("n_homes"),
        avg("oa_lon").alias("mean_lon"),
        avg("oa_lat").alias("mean_lat"),
    )
    ranked_df = top_per_key(
        streets_df, ["cntyvtd"], [desc("n_homes"), "street", "oa_postcode"], top
    )
    return ranked_df.select("cntyvtd", "place", *streets_df.columns[1:])


def single_family_homes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unregistered homes whose address has no unit in any source file."""
    run = PipelineRun(spark, data_dir, settings)
    homes_df = run.unregistered_homes
    multi_unit_keys_df = (
        run.valid_addresses.filter("oa_unit != ''")
        .select("oa_street_address")
        .distinct()
    )
    single_family_df = anti_join_keys(homes_df, materialize(multi_unit_keys_df))
    return single_family_df.select(
        *_TAGGED_HOME_KEY, "oa_street_address", "oa_lon", "oa_lat"
    )


def mask_distance_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the masked addresses and remaining eligible homes for each candidate masking distance."""
    run = PipelineRun(spark, data_dir, settings)
    voterless_df, voters_df, validations_df = run.need(
        "voterless_addresses", "voter_points", "validations"
    )
    distances_df = with_nearest_neighbour(
        with_projected_coords(voterless_df),
        "row_id",
        voters_df,
        "record_id",
        limit=max(SWEEP_DISTANCES_METRES),
    )
    agg_exprs = (f"""struct(
            {metres} AS metres,
            count_if(distance <= {metres}) AS n_masked,
            count_if(status_fault IS NULL AND (distance <= {metres}) IS NOT TRUE) AS n_homes
        )""" for metres in SWEEP_DISTANCES_METRES)
    return with_delivery_status(distances_df, validations_df).selectExpr(
        f"inline(array({', '.join(agg_exprs)}))"
    )


def nearest_voter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest located voter to each eligible home, at any distance, as a potential canvasser."""
    homes_df, voters_df = PipelineRun(
        spark, data_dir, settings, keep=["eligible_homes"]
    ).need("eligible_homes", "voter_points")
    return with_nearest_neighbour(
        homes_df, "row_id", voters_df, "record_id"
    ).selectExpr("row_id", "record_id", "distance AS distance_m")


def canvass_turfs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    turf_size: int = 80,
) -> DataFrame:
    """Split each precinct's unregistered homes into compact turfs sized for a day of canvassing, and write the turfs."""
    run = PipelineRun(spark, data_dir, settings)
    assignments_df = split_into_turfs(
        run.unregistered_homes.select(*_TAGGED_HOME_KEY, "x", "y"),
        "cntyvtd",
        "row_id",
        turf_size,
    )
    homes_df = run.store("turf_homes", assignments_df.drop("x", "y"))
    run.store(
        "turfs",
        homes_df.groupBy("cntyvtd", "turf_no", "centre_x", "centre_y").agg(
            count("*").alias("n_homes")
        ),
    )
    return homes_df
