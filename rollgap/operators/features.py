"""Features for the two classifiers. They depend only on address text, so a saved model can score any new row."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    upper,
)

from rollgap.functions.keys import DEFAULT_RULES, voter_key
from rollgap.functions.similarity import similarity

# Common street types and directions with their postal abbreviations.
STREET_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "COVE": "CV",
    "DRIVE": "DR",
    "LANE": "LN",
    "LOOP": "LOOP",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "WAY": "WAY",
}
DIRECTIONS = {"NORTH": "N", "EAST": "E", "SOUTH": "S", "WEST": "W"}

_N_HASHED_FEATURES = 1 << 12


def _spellings_pattern(abbreviations: dict[str, str]) -> str:
    return "|".join({**abbreviations, **dict.fromkeys(abbreviations.values())})


def _abbreviate(word: Column, abbreviations: dict[str, str]) -> Column:
    lookup = F.expr(
        f"map({', '.join(f'{name!r}, {abbr!r}' for name, abbr in abbreviations.items())})"
    )
    return coalesce(lookup[word], word)


def _parse_key_parts(key_col: str) -> dict[str, Column]:
    """Parse a normalized key into number, direction, name, type and ZIP. Missing parts are ``''``."""
    direction_pattern = _spellings_pattern(DIRECTIONS)
    type_pattern = _spellings_pattern(STREET_TYPES)
    pattern = rf"(?s)\A(\S*)(?: ({direction_pattern})(?= ))?(.*?)(?: ({type_pattern}))?(?: (\d{{5}}\S*))?\z"
    number, direction, name, street_type, zip_code = (
        regexp_extract(key_col, pattern, group) for group in range(1, 6)
    )
    return {
        f"{key_col}_number": number,
        f"{key_col}_direction": _abbreviate(direction, DIRECTIONS),
        f"{key_col}_name": trim(name),
        f"{key_col}_type": _abbreviate(street_type, STREET_TYPES),
        f"{key_col}_zip": zip_code,
    }


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``fuzzy_score`` and ``features`` to rows with a ``voter_key`` and an ``address_key``.

    The keys are parsed and compared part by part, because a single similarity score cannot distinguish a harmless
    missing street type from a conflicting one, or a typo in a name from a different numbered road.
    """
    normalized_keys = {
        alias: trim(voter_key(regexp_replace(name, r"[\s\xA0]+", " "), DEFAULT_RULES))
        for alias, name in (("_v", "voter_key"), ("_a", "address_key"))
    }
    parsed = pairs.withColumns(normalized_keys).withColumns(
        {**_parse_key_parts("_v"), **_parse_key_parts("_a")}
    )
    comparisons = {
        "name_edits": "least(levenshtein(_v_name, _a_name), 6)",
        "first_word_edits": "least(levenshtein(split_part(_v_name, ' ', 1), split_part(_a_name, ' ', 1)), 4)",
        "same_name": "_v_name = _a_name",
        "name_within": "contains(_v_name, _a_name) OR contains(_a_name, _v_name)",
        "other_digits": "regexp_replace(_v_name, '[^0-9]', '') != regexp_replace(_a_name, '[^0-9]', '')",
        "other_number": "_v_number != _a_number",
    }
    for part in ("direction", "type", "zip"):
        comparisons[f"other_{part}"] = f"nullif(_v_{part}, '') != nullif(_a_{part}, '')"
        comparisons[f"voter_lacks_{part}"] = f"_v_{part} = '' AND _a_{part} != ''"
        comparisons[f"address_lacks_{part}"] = f"_a_{part} = '' AND _v_{part} != ''"
    feature_cols = {
        "fuzzy_score": similarity("voter_key", "address_key"),
        "name_score": similarity("_v_name", "_a_name"),
        **{
            name: F.expr(f"coalesce(double({expr}), 0)")
            for name, expr in comparisons.items()
        },
    }
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(parsed.withColumns(feature_cols))
    return assembled.select(*pairs.columns, "fuzzy_score", "features")


def with_address_features(addresses: DataFrame) -> DataFrame:
    """Add ``last_word`` and ``features`` to rows with ``oa_number``, ``oa_street`` and ``oa_unit``.

    Street and unit types are predictive because businesses tend to be on boulevards and highways and in suites.
    """
    street = trim(
        regexp_replace(voter_key("oa_street", DEFAULT_RULES), r"\s*\d+\s*\z", "")
    )
    feature_cols = {
        "street_kind": _abbreviate(substring_index(street, " ", -1), STREET_TYPES),
        "unit_kind": regexp_extract(upper("oa_unit"), r"\A[^\s\d]*", 0),
        "number_length": length("oa_number").cast("string"),
        "last_word": substring_index(upper("oa_street"), " ", -1),
    }
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    return hasher.transform(addresses.withColumns(feature_cols)).select(
        *addresses.columns, "last_word", "features"
    )
