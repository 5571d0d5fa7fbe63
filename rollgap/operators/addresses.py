"""Address cleaning: validation, postcode repair, key generation, deduplication and removal of truncated streets.

Missing strings must be represented as ``''``. Values are not trimmed, and comparisons are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, expr, size, when

from rollgap.functions.keys import DEFAULT_RULES, RuleSet, address_key
from rollgap.operators.areas import AreaIndex
from rollgap.operators.geometry import with_points
from rollgap.operators.membership import has_unique_ids, filter_by_ids
from rollgap.operators.ordering import first_per_key
from rollgap.operators.skew import skew_join, split_skewed_keys

# Address columns required for record linkage.
ADDRESS_COLUMNS = [
    "row_id",
    "oa_street_address",
    "oa_number",
    "oa_street",
    "oa_postcode",
    "oa_lon",
    "oa_lat",
]

# Maximum number of rows per house number and postcode to sort in a single task.
MAX_SORTED_ROWS = 1000

# Only addresses that match on these columns can supersede each other or be candidates for the same voter.
ADDRESS_BLOCKING_KEY = ["oa_postcode", "oa_number"]


def invalid_reason() -> Column:
    """Return the reason an address is invalid (``no_number``, ``zero_number`` or ``no_street``), or null if valid."""
    number = col("oa_number")
    street = col("oa_street")
    return (
        when(number == "", "no_number")
        .when(number == "0", "zero_number")
        .when(street == "", "no_street")
    )


def valid_addresses(addresses: DataFrame) -> DataFrame:
    """Filter to rows that have a street and a house number other than 0."""
    return addresses.filter("oa_number NOT IN ('', '0') AND oa_street != ''")


def with_repaired_postcodes(addresses: DataFrame, zips: AreaIndex) -> DataFrame:
    """Set ``oa_postcode`` to the lowest ZIP code whose area contains the point, and add ``n_areas``.

    The source postcode is often empty or wrong, so it is only used as a fallback for points outside every area.
    """
    with_areas = zips.lookup(addresses, "oa_lon", "oa_lat", include_border=True)
    repaired_postcode = coalesce(array_min("areas"), "oa_postcode")
    return with_areas.withColumns(
        {"oa_postcode": repaired_postcode, "n_areas": size("areas")}
    ).drop("areas")


def clean_addresses(
    addresses: DataFrame, zips: AreaIndex, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Drop invalid rows, repair postcodes, and add the ``oa_street_address`` key and a point geometry."""
    valid_df = valid_addresses(addresses).withColumn(
        "_given_postcode", col("oa_postcode")
    )
    postcode_col = (
        "oa_postcode" if rules.key_has_repaired_postcode else "_given_postcode"
    )
    key = address_key("oa_number", "oa_street", postcode_col, rules)
    keyed_df = (
        with_repaired_postcodes(valid_df, zips)
        .withColumn("oa_street_address", key)
        .drop("_given_postcode", "n_areas")
    )
    return with_points(keyed_df, "oa_lon", "oa_lat")


def dedupe_addresses(addresses: DataFrame) -> DataFrame:
    """Keep the first-loaded row for each address key. The key excludes the unit, so each building becomes one row.

    The input is scanned more than once so that only keys and ids need to be shuffled.
    """
    if has_unique_ids(addresses, "row_id"):
        first_ids = addresses.groupBy("oa_street_address").agg(
            F.min("row_id").alias("row_id")
        )
        return filter_by_ids(addresses, first_ids, "row_id")
    return first_per_key(addresses, ["oa_street_address"], ["row_id"])


def _explode_street_suffixes(addresses: DataFrame) -> DataFrame:
    """Explode each address into one row per proper street suffix that could match another street in its block.

    A block is the rows sharing a house number and postcode. Only suffixes whose length occurs in the block are
    generated. This turns an all-pairs street comparison into an equi-join, regardless of block size.
    """
    # Bitmask of street lengths. Lengths 64 apart share a bit, which at worst generates an unnecessary suffix.
    length_stats = addresses.groupBy(*ADDRESS_BLOCKING_KEY).agg(
        expr("bit_or(shiftleft(1L, length(oa_street) % 64)) AS _lengths"),
        expr("min(length(oa_street)) AS _shortest"),
        expr("max(length(oa_street)) AS _longest"),
    )
    return (
        skew_join(
            addresses, length_stats.filter("_shortest < _longest"), ADDRESS_BLOCKING_KEY
        )
        .filter("_shortest < length(oa_street)")
        .selectExpr(
            "*", "explode(sequence(_shortest, length(oa_street) - 1)) AS _length"
        )
        .filter("getbit(_lengths, _length % 64) = 1")
        .withColumns(
            {
                "longer_street": col("oa_street"),
                "oa_street": expr("right(oa_street, _length)"),
            }
        )
    )


def _keep_longest_streets_by_sort(addresses: DataFrame) -> DataFrame:
    """Drop suffix streets by sorting the reversed names, where a suffix becomes a prefix of the next distinct value."""
    partition_cols = ", ".join(ADDRESS_BLOCKING_KEY)
    window_spec = f"OVER (PARTITION BY _hash, {partition_cols} ORDER BY _backwards)"
    # Repartition first to keep the temporary sort columns out of the shuffle.
    return (
        addresses.repartition(*ADDRESS_BLOCKING_KEY)
        .selectExpr(
            "*",
            f"xxhash64({partition_cols}) AS _hash",
            "reverse(oa_street) AS _backwards",
        )
        .selectExpr("*", f"lead(_backwards, 1, '') {window_spec} AS _next")
        .selectExpr("*", f"max(_next) {window_spec} AS _next_different")
        .filter(
            "_next_different = _backwards OR NOT startswith(_next_different, _backwards)"
        )
        .select(*addresses.columns)
    )


def _keep_longest_streets(addresses: DataFrame, max_sorted_rows: int) -> DataFrame:
    regular_df, skewed_df = split_skewed_keys(
        addresses, ADDRESS_BLOCKING_KEY, max_sorted_rows
    )
    if skewed_df is None:
        return _keep_longest_streets_by_sort(regular_df)
    join_keys = [*ADDRESS_BLOCKING_KEY, "oa_street"]
    longest_df = skewed_df.join(
        _explode_street_suffixes(skewed_df).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return (
        _keep_longest_streets_by_sort(regular_df)
        .unionByName(longest_df)
        .select(*addresses.columns)
    )


def drop_suffix_streets(
    addresses: DataFrame, max_sorted_rows: int = MAX_SORTED_ROWS
) -> DataFrame:
    """Drop rows whose street is a proper suffix of another street with the same house number and postcode.

    Sources often list ``N MAIN ST`` a second time as ``MAIN ST``. The suffix match is literal and may start mid-word.
    Blocks of up to ``max_sorted_rows`` rows are sorted in a single task; larger ones are anti-joined on their suffixes.
    If the rows have unique ids, their other columns are kept out of these shuffles.
    """
    longest_df = _keep_longest_streets(addresses, max_sorted_rows)
    return (
        filter_by_ids(addresses, longest_df, "row_id")
        if has_unique_ids(addresses, "row_id")
        else longest_df
    )


def find_suffix_streets(addresses: DataFrame) -> DataFrame:
    """Return the rows that ``drop_suffix_streets`` drops, with their replacement's ``kept_row_id`` and ``kept_street``.

    The replacement is the longest street with that suffix, with ties going to the first-loaded row.
    """
    join_keys = [*ADDRESS_BLOCKING_KEY, "oa_street"]
    suffixes = _explode_street_suffixes(addresses).selectExpr(
        *join_keys,
        "row_id AS kept_row_id",
        "longer_street AS kept_street",
        "-length(longer_street) AS _brevity",
    )
    return addresses.join(
        first_per_key(suffixes, join_keys, ["_brevity", "kept_row_id"]).drop(
            "_brevity"
        ),
        join_keys,
    )
