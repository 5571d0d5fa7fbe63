"""Tests for voter proximity masking and delivery status. All addresses are synthetic."""

from rollgap.operators.geometry import with_projected_coords
from rollgap.operators.homes import mask_near_voters, with_delivery_status
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import make_df, collect_sorted


@without_broadcasts
def test_addresses_are_shuffled_once_for_mask_and_status(spark, either_join):
    rows = [
        (1, "1 OAK ST 78701", -97.5, 30.25),
        *[(2, "2 OAK ST 78701", -97.6, 30.25)] * 2,
    ]
    addresses = make_df(
        spark,
        "row_id long, oa_street_address string, oa_lon double, oa_lat double",
        rows,
    )
    status_schema = (
        "oa_street_address string, residential string, vacant string, active string"
    )
    cache = make_df(spark, status_schema, [("2 OAK ST 78701", "Residential", "Y", "Y")])
    result = with_delivery_status(
        mask_near_voters(
            addresses, with_projected_coords(addresses.filter("row_id = 1")), 10
        ),
        cache,
    )
    assert len(find_shuffles_with_columns(result, "oa_lon")) == 1
    assert collect_sorted(result, "row_id", "join_mask", "status_fault") == [
        (1, 1, None),
        *[(2, 0, "vacant")] * 2,
    ]


@without_broadcasts
def test_addresses_are_shuffled_without_projected_coords(spark, either_join):
    addresses = make_df(
        spark,
        "oa_street_address string, oa_lon double, oa_lat double",
        [("1 OAK ST", -97.5, 30.25)],
    )
    masked = mask_near_voters(addresses, with_projected_coords(addresses), 10)
    assert not find_shuffles_with_columns(masked, "oa_lon", "x")
    assert collect_sorted(masked, "x", "y") == collect_sorted(
        with_projected_coords(addresses), "x", "y"
    )
