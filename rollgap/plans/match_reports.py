"""Reports for assessing and tuning record linkage quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, count_distinct, expr, upper

from rollgap.functions.keys import words
from rollgap.operators.geometry import with_projected_coords
from rollgap.operators.linkage import MATCH_TIERS
from rollgap.operators.ordering import first_per_key
from rollgap.operators.skew import skew_join
from rollgap.operators.voters import VOTER_ADDRESS_KEY
from rollgap.plans.run import PipelineRun
from rollgap.runtime import union_all
from rollgap.settings import DEFAULTS, Settings

SWEEP_THRESHOLDS_PERMILLE = (600, 700, 750, 800, 850, 867, 900, 950, 1000)


def fuzzy_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accepted and rejected fuzzy match counts and best score for each address without an exact match."""
    addresses_df, matches_df = PipelineRun(spark, data_dir, settings).need(
        "leftover_addresses", "fuzzy_matches"
    )
    match_stats_df = matches_df.groupBy(
        col("fuzzy_match").alias("oa_street_address")
    ).agg(
        expr("sum(if(accepted, n_records, 0)) AS n_accepted"),
        expr("sum(if(accepted, 0, n_records)) AS n_rejected"),
        count_distinct("vf_street_address").alias("n_spellings"),
        F.max("fuzzy_score").alias("best_score"),
    )
    joined_df = addresses_df.join(match_stats_df, "oa_street_address", "left").select(
        "row_id", *match_stats_df.columns
    )
    return joined_df.fillna(0, ["n_accepted", "n_rejected", "n_spellings"])


def fuzzy_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count matched voters, matched and unmatched addresses, and keys to geocode for each candidate threshold."""
    addresses_df, matches_df = PipelineRun(spark, data_dir, settings).need(
        "leftover_addresses", "fuzzy_matches"
    )
    # An address is matched if its highest score meets the threshold; a key needs geocoding if its lowest does not.
    combined_df = union_all(
        [
            matches_df.select("fuzzy_score", "n_records"),
            matches_df.groupBy("fuzzy_match").agg(
                F.max("fuzzy_score").alias("best_claim")
            ),
            matches_df.groupBy("vf_street_address").agg(
                F.min("fuzzy_score").alias("worst_row")
            ),
            addresses_df.select("row_id"),
        ]
    )
    agg_exprs = (f"""struct(
            {permille} AS threshold_permille,
            coalesce(sum(n_records) FILTER (WHERE fuzzy_score >= {permille}e-3), 0) AS n_voters,
            count_if(best_claim >= {permille}e-3) AS n_addresses,
            count(row_id) - count_if(best_claim >= {permille}e-3) AS n_voterless,
            count_if(worst_row < {permille}e-3) AS n_geocode_keys
        )""" for permille in SWEEP_THRESHOLDS_PERMILLE)
    return combined_df.selectExpr(f"inline(array({', '.join(agg_exprs)}))")


def street_word_swaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count single-word substitutions in accepted fuzzy matches. Frequent ones are candidates for rewrite rules."""
    accepted_df = PipelineRun(spark, data_dir, settings).fuzzy_matches.filter(
        "accepted"
    )
    address_col = upper("fuzzy_match").alias("address")
    pairs_df = accepted_df.groupBy("vf_street_address", address_col).agg(
        F.sum("n_records").alias("n")
    )
    tokenized_df = pairs_df.withColumns(
        {"voter_word": words("vf_street_address"), "address_word": words("address")}
    )
    swaps_expr = "filter(arrays_zip(voter_word, address_word), pair -> pair.voter_word != pair.address_word) AS swaps"
    return (
        tokenized_df.filter("size(voter_word) = size(address_word)")
        .selectExpr("n", swaps_expr)
        .filter("size(swaps) = 1")
        .selectExpr("n", "inline(swaps)")
        .groupBy("voter_word", "address_word")
        .agg(count("*").alias("n_pairs"), F.sum("n").alias("n_voters"))
    )


def linkage_quality_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of quality metrics: voters per match tier, distinct voter addresses and masked addresses."""
    placements_df, masked_df = PipelineRun(spark, data_dir, settings).need(
        "placements", "masked_addresses"
    )
    per_address_df = placements_df.groupBy(
        *VOTER_ADDRESS_KEY, "match_tier", "n_records"
    ).agg(count("*").alias("n_places"))
    voter_metrics_df = per_address_df.selectExpr(
        "sum(n_records * n_places) AS n_rows",
        "sum(n_records) AS n_voters",
        *(
            f"sum(if(match_tier = '{tier}', n_records, 0)) AS n_{tier}"
            for tier in MATCH_TIERS
        ),
        "count(DISTINCT vf_street_address) AS n_voter_addresses",
    )
    metrics_df = union_all(
        [
            voter_metrics_df,
            masked_df.selectExpr(
                "count(*) AS n_voterless", "sum(join_mask) AS n_masked"
            ),
        ]
    )
    return metrics_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics_df.columns)
    )


def county_match_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count voters per match tier by county and housing type. A low match rate suggests gaps in the address files."""
    voters_df, placements_df = PipelineRun(spark, data_dir, settings).need(
        "keyed_voters", "placements"
    )
    group_columns = ["vf_countyname", "vf_multi_unit"]
    tiers_df = placements_df.select(*VOTER_ADDRESS_KEY, "match_tier").distinct()
    tier_aggs = (
        expr(f"sum(if(match_tier = '{tier}', count, 0)) AS n_{tier}")
        for tier in MATCH_TIERS
    )
    joined_df = (
        voters_df.groupBy(*VOTER_ADDRESS_KEY, *group_columns)
        .count()
        .join(tiers_df, VOTER_ADDRESS_KEY)
    )
    counts_df = joined_df.groupBy(*group_columns).agg(
        F.sum("count").alias("n_voters"), *tier_aggs
    )
    return counts_df.selectExpr("*", "(n_exact + n_fuzzy) / n_voters AS matched_share")


def precinct_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the voters located inside at least one precinct, but not the one on their record."""
    run = PipelineRun(spark, data_dir, settings)
    voters_df, placements_df, precinct_index = run.need(
        "prepared_voters", "placements", "precinct_index"
    )
    points_df = with_projected_coords(
        first_per_key(
            placements_df.filter("lon IS NOT NULL"), VOTER_ADDRESS_KEY, ["row_id"]
        ),
        "lon",
        "lat",
    )
    point_precincts_df = precinct_index.lookup(
        points_df, "x", "y", include_border=False
    )
    # Reference both join sides in one predicate; pushdown would evaluate the point-in-polygon test twice.
    is_mismatch = "size(array_remove(areas, vf_cntyvtd)) = greatest(size(areas), 1)"
    known_precincts_df = run.precinct_boundaries.selectExpr(
        "cntyvtd AS vf_cntyvtd", "true AS known"
    )
    return (
        skew_join(
            voters_df.filter("vf_cntyvtd IS NOT NULL"),
            point_precincts_df,
            VOTER_ADDRESS_KEY,
        )
        .filter(is_mismatch)
        .join(known_precincts_df, "vf_cntyvtd", "left")
        .withColumns(
            {
                "found_cntyvtd": array_min("areas"),
                "stated_exists": col("known").isNotNull(),
            }
        )
        .select(
            "record_id", "match_tier", "vf_cntyvtd", "found_cntyvtd", "stated_exists"
        )
    )
