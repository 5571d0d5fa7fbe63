"""Tests for row compaction and address joins. All voters and addresses are synthetic."""

from rollgap.operators.abridging import compact_keyed_rows, compact_voters
from rollgap.operators.voters import VOTER_ADDRESS_KEY, join_by_address, with_voter_keys
from rollgap.sources.schemas import schema_ddl
from tests.tables import make_df, collect_sorted, make_voter


def test_compaction_omits_address_fields_derivable_from_key(spark):
    rows = [
        ("1 OAK ST 78701", "1", "OAK ST", "78701"),
        ("1 1/2 CR 5 ", "1 1/2", "COUNTY ROAD 5", ""),
        ("2 ELM 78701", None, None, None),
        (None, "3", "", None),
    ]
    df = make_df(
        spark,
        "oa_street_address string, oa_number string, oa_street string, oa_postcode string",
        rows,
    )
    compact_df, restore = compact_keyed_rows(df)
    assert compact_df.first() == ("1 OAK ST 78701", None, None, None)
    assert restore(compact_df).dtypes == df.dtypes and collect_sorted(
        restore(compact_df)
    ) == collect_sorted(df)


def test_voter_records_are_restored_exactly(spark):
    rows = [
        make_voter(1, "1", "OAK", vf_streetprefix="N"),
        make_voter(2, "1 A", "Mc  Straße", "", "", vf_city="A;B", vf_aptno=";"),
        make_voter(3, None, None, None, None),
    ]
    df = with_voter_keys(make_df(spark, schema_ddl("voter_records"), rows))
    compact_df, restore = compact_voters(df)
    assert restore(compact_df).dtypes == df.dtypes and collect_sorted(
        restore(compact_df)
    ) == collect_sorted(df)


def test_join_does_not_match_equal_addresses_with_different_blocking_keys(spark):
    blocking_keys = [("1", "7"), ("1 A", "7"), ("1 ", "A7"), (None, "7")]
    rows = [(*key, "1 A ST 7", i) for i, key in enumerate(blocking_keys)]
    schema = "vf_streetno string, vf_zip5 string, vf_street_address string"
    left, right = (
        make_df(spark, f"{schema}, {name} long", rows) for name in ("ours", "theirs")
    )
    expected = sorted((*row, row[-1]) for row in rows[:3])
    assert (
        collect_sorted(join_by_address(left, right))
        == collect_sorted(left.join(right, VOTER_ADDRESS_KEY))
        == expected
    )
