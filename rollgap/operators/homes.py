"""Filter addresses without a matched voter down to homes eligible for canvassing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollgap.functions.projection import STATE_GRID
from rollgap.operators.abridging import compact_keyed_rows
from rollgap.operators.geometry import with_projected_coords, with_points
from rollgap.operators.lookups import STATUS_COLUMNS
from rollgap.operators.radius import flag_within_radius

# A null status matches no branch, so homes with an unknown status remain eligible.
_STATUS_FAULT_SQL = """CASE
    WHEN residential != 'Residential' THEN 'not_residential'
    WHEN active = 'N' THEN 'inactive'
    WHEN vacant = 'Y' THEN 'vacant'
END AS status_fault"""


def mask_near_voters(
    addresses: DataFrame, voter_points: DataFrame, radius_metres: float
) -> DataFrame:
    """Project addresses to the state grid and add ``join_mask``: 1 if a voter's point is within the radius.

    Such an address is most likely that voter's home under a different spelling. Rows that share a key must have the
    same coordinates.
    """
    compacted, restore = compact_keyed_rows(addresses)
    # The flags are joined on the address key, which gives the partitioning that ``with_delivery_status`` needs.
    masked = flag_within_radius(
        with_projected_coords(compacted),
        "oa_street_address",
        voter_points,
        radius_metres,
        "join_mask",
    )
    # Recompute the projected coordinates to keep them out of that shuffle.
    return with_points(with_projected_coords(restore(masked)), "x", "y", STATE_GRID)


def with_delivery_status(
    addresses: DataFrame, validation_cache: DataFrame
) -> DataFrame:
    """Add the cached status columns and ``status_fault``, the first reason the address is uninhabited, or null."""
    statuses = validation_cache.select("oa_street_address", *STATUS_COLUMNS)
    compacted, restore = compact_keyed_rows(addresses)
    validated = restore(compacted.join(statuses, "oa_street_address", "left"))
    return validated.selectExpr(*addresses.columns, *STATUS_COLUMNS, _STATUS_FAULT_SQL)


def eligible_homes(addresses: DataFrame) -> DataFrame:
    """Filter masked and validated addresses to those with no nearby voter and no ``status_fault``."""
    return addresses.filter("join_mask = 0 AND status_fault IS NULL").drop(
        "join_mask", "status_fault"
    )
