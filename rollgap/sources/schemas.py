"""Schemas of the input tables and their raw source files."""

from __future__ import annotations

from rollgap.functions.geometry import SHAPE_TYPE
from rollgap.functions.projection import NAD83, STATE_GRID

# The header of a public address file.
ADDRESS_HEADER = (
    "LON",
    "LAT",
    "NUMBER",
    "STREET",
    "UNIT",
    "CITY",
    "DISTRICT",
    "REGION",
    "POSTCODE",
    "ID",
    "HASH",
)

# The required columns of a voter file.
VOTER_HEADER = (
    "Voter File VANID",
    "Sex",
    "Age",
    "StreetPrefix",
    "StreetNo",
    "StreetName",
    "StreetType",
    "AptType",
    "AptNo",
    "City",
    "State",
    "Zip5",
    "PrecinctName",
    "CountyName",
)


def normalize_column_name(header: str, prefix: str = "") -> str:
    """Convert a header or attribute name to a column name: trim, lowercase, and replace spaces with ``_``."""
    return prefix + header.strip().lower().replace(" ", "_")


ADDRESS_FIELDS = tuple(normalize_column_name(name, "oa_") for name in ADDRESS_HEADER)
VOTER_FIELDS = tuple(normalize_column_name(name, "vf_") for name in VOTER_HEADER)


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_SERVICE_POINT_FIELDS = {"ss_lon": "double", "ss_lat": "double"}

SCHEMAS: dict[str, dict[str, str]] = {
    "address_points": {
        "row_id": "bigint",
        **_string_fields("source_file", *ADDRESS_FIELDS),
        "oa_lon": "double",
        "oa_lat": "double",
    },
    "voter_records": {
        "record_id": "bigint",
        **_string_fields("source_file", *VOTER_FIELDS),
        "updated_at": "timestamp",
    },
    "postal_directory": {
        "entry_id": "bigint",
        **_string_fields("street", "zipcode"),
        "candidate_index": "int",
        **_string_fields("residential", "vacant", "active"),
        **_SERVICE_POINT_FIELDS,
    },
    "validation_cache": {
        **_string_fields("oa_street_address", "residential", "vacant", "active"),
        **_SERVICE_POINT_FIELDS,
    },
    "geocode_cache": {
        **_string_fields("vf_street_address", "residential", "vacant"),
        **_SERVICE_POINT_FIELDS,
    },
    "match_reviews": {
        "review_id": "bigint",
        **_string_fields("voter_key", "address_key"),
        "is_same": "boolean",
    },
    "county_codes": _string_fields("county_name", "county_code"),
    "zip_areas": {"zcta5ce10": "string", "geom": SHAPE_TYPE},
    "district_areas": {"geoid": "string", "geom": SHAPE_TYPE},
    "precinct_areas": {"cntyvtd": "string", "geom": SHAPE_TYPE},
}

# The feature ID column and source coordinate system of each boundary layer.
LAYER_IDS = {"zip": "zcta5ce10", "district": "geoid", "precinct": "cntyvtd"}
LAYER_SRIDS = {"zip": NAD83, "district": NAD83, "precinct": STATE_GRID}


def schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())
