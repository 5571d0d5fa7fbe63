"""Link voters to addresses by exact key match, falling back to fuzzy matching and then geocoding.

The ``voters`` argument of these functions may hold individual voter records or distinct voter addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, desc, expr, inline, lit, struct

from rollgap.functions.keys import DEFAULT_RULES, RuleSet, voter_key
from rollgap.operators.abridging import compact_keyed_rows, compact_voters
from rollgap.operators.fuzzy import find_similar_pairs
from rollgap.operators.membership import bloom_prefilter, anti_join_keys
from rollgap.operators.ordering import first_per_key, last_per_key, top_per_key
from rollgap.operators.skew import skew_join
from rollgap.operators.voters import VOTER_ADDRESS_KEY
from rollgap.runtime import union_all

MATCH_TIERS = ("exact", "fuzzy", "geocoded", "unlocated")

_UPPERCASE_KEY_SQL = "upper(oa_street_address)"


def _exact_join_condition() -> Column:
    return expr(f"{_UPPERCASE_KEY_SQL} = vf_street_address")


def _join_compacted(
    voters: DataFrame, addresses: DataFrame, on: Column, how: str = "inner"
) -> DataFrame:
    (voters, restore_voters), (addresses, restore_addresses) = compact_voters(
        voters
    ), compact_keyed_rows(addresses)
    return restore_addresses(restore_voters(voters.join(addresses, on, how)))


def exact_pairs(
    voters: DataFrame, addresses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join voters to addresses on the upper-cased address key. A ``left`` join also keeps unmatched voters."""
    return _join_compacted(voters, addresses, _exact_join_condition(), how)


def find_unmatched_addresses(addresses: DataFrame, voters: DataFrame) -> DataFrame:
    """Return the addresses with no exact voter match."""
    return addresses.join(voters, _exact_join_condition(), "left_anti")


def find_unmatched_voters(voters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the voters with no exact address match."""
    return voters.join(addresses, _exact_join_condition(), "left_anti")


def match_by_key(voters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return exact matches and the unmatched rows of both inputs from a single full outer join.

    ``side`` is ``both`` for a match, and ``voter`` or ``address`` for an unmatched row, whose other columns are null.
    """
    side_sql = "CASE WHEN row_id IS NULL THEN 'voter' WHEN vf_street_address IS NULL THEN 'address' ELSE 'both' END"
    keys = voters.select("vf_street_address")
    joined = _join_compacted(
        voters,
        bloom_prefilter(addresses, [_UPPERCASE_KEY_SQL], keys),
        _exact_join_condition(),
        "full",
    )
    return union_all(
        [joined, bloom_prefilter(addresses, [_UPPERCASE_KEY_SQL], keys, "left_anti")]
    ).withColumn("side", expr(side_sql))


def _find_similar_candidates(
    voter_addresses: DataFrame, addresses: DataFrame, cutoff: float, top_k: int
) -> DataFrame:
    texts = voter_addresses.selectExpr(
        "vf_streetno", "vf_zip5", "vf_street_address AS text"
    )
    candidates = addresses.selectExpr(
        "oa_number vf_streetno", "oa_postcode vf_zip5", "oa_street_address candidate"
    )
    block_cols = ["vf_streetno", "vf_zip5"]
    pairs = find_similar_pairs(
        texts,
        bloom_prefilter(candidates, block_cols, texts.select(block_cols)),
        block_cols,
        cutoff,
        top_k,
    )
    return pairs.withColumnsRenamed(
        {"text": "vf_street_address", "candidate": "oa_street_address"}
    )


def rank_candidates(
    voter_addresses: DataFrame, addresses: DataFrame, cutoff: float, top_k: int
) -> DataFrame:
    """Return the ``top_k`` most similar addresses for each distinct voter address, blocking on house number and ZIP."""
    order_by = [desc("rank_score"), desc("oa_street_address")]
    return top_per_key(
        _find_similar_candidates(voter_addresses, addresses, cutoff, top_k),
        VOTER_ADDRESS_KEY,
        order_by,
        top_k,
    )


def fuzzy_matches(
    voter_addresses: DataFrame, addresses: DataFrame, cutoff: float, threshold: float
) -> DataFrame:
    """Add ``fuzzy_match``, ``fuzzy_score`` and ``accepted`` to the distinct voter addresses.

    The match is the most similar address key with the same house number and ZIP, with ties broken by the greatest key.
    It is ``''``, with score 0, if no candidate reaches the cutoff. Candidates are ranked by the ratio from address to
    voter, but the threshold is applied to the ratio from voter to address.
    """
    candidates = _find_similar_candidates(voter_addresses, addresses, cutoff, 1)
    best_matches = last_per_key(
        candidates.drop("n_candidates"),
        VOTER_ADDRESS_KEY,
        ["rank_score", "oa_street_address"],
    )
    score = coalesce("score", lit(0.0))
    return voter_addresses.join(best_matches, VOTER_ADDRESS_KEY, "left").select(
        *voter_addresses.columns,
        coalesce("oa_street_address", lit("")).alias("fuzzy_match"),
        score.alias("fuzzy_score"),
        (score >= threshold).alias("accepted"),
    )


def join_fuzzy_matches(matches: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join accepted fuzzy matches to their addresses."""
    return _join_compacted(
        matches.filter("accepted"), addresses, expr("fuzzy_match = oa_street_address")
    )


def prefilter_matched_addresses(addresses: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all addresses with an accepted match, plus some false positives, without shuffling the addresses."""
    return bloom_prefilter(
        addresses,
        ["oa_street_address"],
        matches.filter("accepted").select("fuzzy_match"),
    )


def voterless_addresses(
    addresses: DataFrame, matches: DataFrame, keep_rejected_claims: bool = False
) -> DataFrame:
    """Return each address that has no accepted match, once.

    With ``keep_rejected_claims``, an address referenced in ``matches`` instead appears once per rejected match, even if
    another was accepted, with that match's ``claim_record_id`` and ``claim_score``.
    """
    if keep_rejected_claims:
        join_condition = expr("fuzzy_match = oa_street_address")
        unmatched_or_rejected = addresses.join(matches, join_condition, "left").filter(
            "accepted IS NOT TRUE"
        )
        return unmatched_or_rejected.selectExpr(
            *addresses.columns,
            "record_id AS claim_record_id",
            "fuzzy_score AS claim_score",
        )
    return anti_join_keys(
        addresses,
        matches.filter("accepted").selectExpr("fuzzy_match AS oa_street_address"),
    )


def combine_tiers(
    exact: DataFrame, fuzzy: DataFrame, unmatched: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Union the voters from all tiers, with ``match_tier``, the matched address's ``row_id``, ``lon`` and ``lat``.

    ``exact`` and ``fuzzy`` are voter-address pairs. Voters in ``unmatched`` get their coordinates from the geocode
    cache, and are marked ``unlocated`` if it has no point for their key.
    """
    common_cols = [name for name in unmatched.columns if name in exact.columns]
    address_cols = ["row_id", "oa_lon AS lon", "oa_lat AS lat"]
    geocoded = unmatched.join(
        geocodes.select("vf_street_address", "geom"), "vf_street_address", "left"
    ).selectExpr(
        *common_cols,
        "if(geom IS NULL, 'unlocated', 'geocoded') AS match_tier",
        "geom.x AS lon",
        "geom.y AS lat",
    )
    return union_all(
        [
            exact.selectExpr(*common_cols, "'exact' AS match_tier", *address_cols),
            fuzzy.selectExpr(*common_cols, "'fuzzy' AS match_tier", *address_cols),
            geocoded,
        ]
    )


def match_by_relaxed_keys(
    voters: DataFrame, addresses: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Match voter records on their key without the direction, then without both direction and street type.

    ``key_used`` records which variant matched.
    """
    key_variants = [
        struct(
            lit(attempt).alias("attempt"),
            lit(variant).alias("key_used"),
            voter_key(f"vf_street_address_{variant}", rules).alias("vf_street_address"),
        )
        for attempt, variant in enumerate(("no_prefix", "no_type"))
    ]
    relaxed_keys = voters.select("record_id", inline(array(*key_variants)))
    pairs = exact_pairs(relaxed_keys, addresses).select(
        "record_id", "row_id", "oa_street_address", "key_used", "attempt"
    )
    return first_per_key(pairs, ["record_id"], ["attempt", "row_id"]).drop("attempt")


def with_unmatched_reason(
    voters: DataFrame, searched_addresses: DataFrame, all_addresses: DataFrame
) -> DataFrame:
    """Add the ``reason`` each voter has no match in ``searched_addresses``, a subset of ``all_addresses``."""
    lookups = {
        "_known": all_addresses.selectExpr(
            "upper(oa_street_address) AS vf_street_address"
        ),
        "_zip": searched_addresses.selectExpr("oa_postcode AS vf_zip5"),
        "_number": searched_addresses.selectExpr(
            "oa_postcode AS vf_zip5", "oa_number AS vf_streetno"
        ),
    }
    flagged = voters
    for flag, lookup in lookups.items():
        flagged = skew_join(
            flagged,
            lookup.distinct().withColumn(flag, lit(True)),
            lookup.columns,
            "left",
        )
    reason_sql = """CASE
        WHEN '' IN (vf_streetno, vf_streetname, vf_zip5) THEN 'incomplete'
        WHEN _known THEN 'outside_districts'
        WHEN _zip IS NULL THEN 'unknown_zip'
        WHEN _number IS NULL THEN 'unknown_number'
        ELSE 'other_street'
    END AS reason"""
    return flagged.selectExpr(*voters.columns, reason_sql)
