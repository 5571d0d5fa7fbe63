"""Derive join keys, flags and latest records from voter rows. Missing strings are expected to be ``''``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, upper, when

from rollgap.functions.keys import (
    DEFAULT_RULES,
    RuleSet,
    precinct_key,
    join_with_spaces,
    voter_key,
)
from rollgap.operators.abridging import (
    compact_keyed_rows,
    compact_voters,
    key_part_exprs,
)
from rollgap.operators.ordering import last_per_key, with_previous_row
from rollgap.operators.skew import skew_join

# Matching depends only on these columns, so it runs once per distinct combination rather than once per voter.
VOTER_ADDRESS_KEY = ["vf_streetno", "vf_zip5", "vf_street_address"]

PERSON_ID = "vf_voter_file_vanid"
RECENCY_ORDER = ["updated_at", "record_id"]


def with_voter_keys(voters: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add the join key ``vf_street_address``, two looser variants of it, and the housing flags."""
    full_address = join_with_spaces(
        "vf_streetno", "vf_streetprefix", "vf_streetname", "vf_streettype", "vf_zip5"
    )
    return voters.withColumns(
        {
            "vf_street_address": voter_key(full_address, rules),
            "vf_street_address_no_prefix": upper(
                join_with_spaces(
                    "vf_streetno", "vf_streetname", "vf_streettype", "vf_zip5"
                )
            ),
            "vf_street_address_no_type": join_with_spaces(
                "vf_streetno", "vf_streetname", "vf_zip5"
            ),
            "vf_residential": lit("y"),
            "vf_multi_unit": expr("if(vf_apttype = '', 'n', 'y')"),
        }
    )


def with_precinct_key(voters: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Add ``vf_countycode`` and the precinct key ``vf_cntyvtd``, both null unless the county name matches exactly."""
    codes = county_codes.selectExpr(
        "county_name AS vf_countyname", "county_code AS vf_countycode"
    )
    key = precinct_key(col("vf_countycode"), col("vf_precinctname"))
    return voters.join(codes, "vf_countyname", "left").select(
        *voters.columns, "vf_countycode", key.alias("vf_cntyvtd")
    )


def distinct_voter_addresses(voters: DataFrame) -> DataFrame:
    """Return one row per house number, ZIP and key, with ``n_records`` and the lowest id as ``first_record_id``."""
    compacted, restore = compact_keyed_rows(
        voters.select(*VOTER_ADDRESS_KEY, "record_id")
    )
    aggregates = count("*").alias("n_records"), F.min("record_id").alias(
        "first_record_id"
    )
    return restore(compacted.groupBy(*VOTER_ADDRESS_KEY).agg(*aggregates))


def join_by_address(voters: DataFrame, address_attrs: DataFrame) -> DataFrame:
    """Inner join on ``VOTER_ADDRESS_KEY``, shuffling house number and ZIP only if not derivable from the key string."""
    number, _, zip5 = key_part_exprs("vf_street_address")
    encoded_number_zip = "concat(length(vf_streetno), ' ', vf_streetno, vf_zip5)"
    block_key = expr(
        f"if(vf_streetno = {number} AND vf_zip5 = {zip5}, '', {encoded_number_zip})"
    )
    compacted, restore = compact_voters(voters.withColumn("_block", block_key))
    keyed_attrs = address_attrs.withColumn("_block", block_key).drop(
        "vf_streetno", "vf_zip5"
    )
    joined = restore(compacted.join(keyed_attrs, ["vf_street_address", "_block"]))
    return joined.select(
        *dict.fromkeys([*VOTER_ADDRESS_KEY, *voters.columns, *address_attrs.columns])
    )


def get_latest_records(voters: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each person's latest record. Null timestamps count as oldest, and the higher ``record_id`` breaks ties."""
    return last_per_key(voters, [PERSON_ID], RECENCY_ORDER, *aggregates)


def find_address_changes(voters: DataFrame) -> DataFrame:
    """Return records whose address key differs from the person's previous record, which is added as ``previous``."""
    records = voters.select(
        PERSON_ID, *RECENCY_ORDER, "vf_street_address", "source_file"
    )
    move_flags = records.groupBy(PERSON_ID).agg(
        expr("min(vf_street_address) != max(vf_street_address) AS moved")
    )
    histories = skew_join(records, move_flags.filter("moved"), [PERSON_ID], "left_semi")
    with_previous = with_previous_row(
        histories, [PERSON_ID], RECENCY_ORDER, ["vf_street_address", "source_file"]
    )
    return with_previous.filter("previous.vf_street_address != vf_street_address")


def plausible_age(age: Column) -> Column:
    """Parse the age as an integer, returning null unless it has one to three digits and is between 18 and 120."""
    years = when(age.rlike(r"\A[0-9]{1,3}\z"), age).cast("int")
    return when(years.between(18, 120), years)
