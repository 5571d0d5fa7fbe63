import random

import pytest

from rollgap.functions.keys import SCRIPT_RULES
from rollgap.operators import addresses
from rollgap.operators.areas import AreaIndex
from rollgap.operators.geometry import set_srid
from rollgap.sources.schemas import schema_ddl
from tests.shuffles import find_shuffles_with_columns
from tests.tables import BOUNDARIES, make_address, make_df, collect_sorted


def make_raw_addresses_df(spark, rows):
    return make_df(spark, schema_ddl("address_points"), rows).fillna("")


@pytest.fixture(scope="module")
def zips(spark):
    return AreaIndex(
        set_srid(
            make_df(spark, schema_ddl("zip_areas"), BOUNDARIES["zip_areas"]), 4326
        ),
        "zcta5ce10",
        4326,
    )


def test_only_empty_values_and_literal_zero_are_invalid(spark):
    cases = [
        ("", "A"),
        ("0", "A"),
        (None, ""),
        ("1", ""),
        ("1", None),
        ("00", "A"),
        (" ", "A"),
        ("12A", " "),
    ]
    df = make_raw_addresses_df(
        spark, [make_address(row_id, *case, -97.5) for row_id, case in enumerate(cases)]
    )
    assert collect_sorted(addresses.valid_addresses(df), "row_id") == [(5,), (6,), (7,)]
    reasons = [
        reason
        for _, reason in collect_sorted(df.select("row_id", addresses.invalid_reason()))
    ]
    assert reasons == [
        "no_number",
        "zero_number",
        "no_number",
        "no_street",
        "no_street",
        None,
        None,
        None,
    ]


def test_assigns_lowest_postcode_among_containing_areas(spark, zips):
    postcode_by_lon = {-96.5: "wrong", -97.0: None, -90.0: "kept", None: "kept too"}
    df = make_raw_addresses_df(
        spark,
        [
            make_address(n, "1", "A", lon, postcode=postcode)
            for n, (lon, postcode) in enumerate(postcode_by_lon.items())
        ],
    )
    columns = "row_id", "oa_postcode", "oa_street_address"
    assert collect_sorted(addresses.clean_addresses(df, zips), *columns) == [
        (0, "78702", "1 A 78702"),
        (1, "78701", "1 A 78701"),
        (2, "kept", "1 A kept"),
        (3, "kept too", "1 A kept too"),
    ]
    script_rules_result = collect_sorted(
        addresses.clean_addresses(df, zips, SCRIPT_RULES), *columns
    )
    assert script_rules_result[:2] == [(0, "78702", "1 A wrong"), (1, "78701", "1 A ")]


def test_dedupe_keeps_entire_first_row_per_key(spark, zips):
    rows = [
        make_address(9, "1", "MC NEIL", -97.5, oa_unit="B"),
        make_address(4, "1", "MCNEIL", None),
        make_address(7, "1", "McNeil", -97.1),
    ]
    deduped_df = addresses.dedupe_addresses(
        addresses.clean_addresses(make_raw_addresses_df(spark, rows), zips)
    )
    assert collect_sorted(deduped_df, "row_id", "oa_street", "oa_lon", "oa_unit") == [
        (4, "MCNEIL", None, ""),
        (7, "McNeil", -97.1, ""),
    ]


def test_suffix_streets_match_brute_force_comparison(spark):
    rng = random.Random(5)
    streets = ["".join(rng.choices("A %_é", k=rng.randint(1, 5))) for _ in range(500)]
    streets += [
        "X" * 64 + "OAK",
        "OAK",
        "CLOAK",
        "oak",
        "Y" * 200,
        "Y" * 136,
        "Y" * 136,
    ]
    rows = [
        (n, "1" if n % 5 or n >= 500 else rng.choice("234"), "78701", street)
        for n, street in enumerate(streets)
    ]
    df = make_df(
        spark,
        "row_id long, oa_number string, oa_postcode string, oa_street string",
        rows,
    )

    expected = []
    for row_id, number, _, street in rows:
        if longer_streets := [
            (-len(s), n, s)
            for n, other_number, _, s in rows
            if other_number == number and s != street and s.endswith(street)
        ]:
            expected.append((row_id, *min(longer_streets)[1:]))
    assert (
        collect_sorted(
            addresses.find_suffix_streets(df), "row_id", "kept_row_id", "kept_street"
        )
        == expected
    )
    remaining_rows = [
        row for row in rows if row[0] not in {dropped[0] for dropped in expected}
    ]
    for sorted_rows in (100, 1000):
        assert (
            collect_sorted(addresses.drop_suffix_streets(df, sorted_rows))
            == remaining_rows
        )


def test_streets_are_shuffled_without_their_sort_keys(spark):
    streets = [("78701", "1", "MAIN ST"), ("78701", "1", "N MAIN ST")]
    df = make_df(
        spark, "oa_postcode string, oa_number string, oa_street string", streets
    )
    deduped_df = addresses.drop_suffix_streets(df)
    assert [shuffle.columns for shuffle in find_shuffles_with_columns(deduped_df)] == [
        set(df.columns)
    ]
    assert collect_sorted(deduped_df) == streets[1:]


def test_drops_duplicates_and_suffix_streets_without_shuffling_full_rows(spark, zips):
    rows = [
        make_address(n, "1", street, -97.5)
        for n, street in enumerate(["MAIN ST", "N MAIN ST", "N MAIN ST"])
    ]

    def clean_and_dedupe(raw_rows):
        cleaned_df = addresses.clean_addresses(
            make_raw_addresses_df(spark, raw_rows), zips
        )
        return addresses.drop_suffix_streets(addresses.dedupe_addresses(cleaned_df))

    deduped_df = clean_and_dedupe(rows)
    assert not find_shuffles_with_columns(deduped_df, "oa_lon")
    assert (
        collect_sorted(deduped_df, "row_id")
        == collect_sorted(clean_and_dedupe(rows * 2), "row_id")
        == [(1,)]
    )
