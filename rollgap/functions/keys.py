"""String join keys that link voters to addresses (``NUMBER STREET ZIP``) and to precincts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    repeat,
    right,
    split,
    substr,
    upper,
)

Rewrite = tuple[str, str]

# Rewrites used to normalize keys, as (search string, replacement).
COUNTY_ROAD = ("COUNTY ROAD", "CR")
STATE_ROAD = ("STATE ROAD", "SR")
RANCH_ROAD = ("RANCH ROAD", "RR")
HIGHWAY = ("HIGHWAY", "HWY")
MC = ("MC ", "MC")
DOUBLE_SPACE = ("  ", " ")


@dataclass(frozen=True)
class RuleSet:
    """Key normalization rules. Each rewrite is one left-to-right pass that ignores word boundaries; order matters."""

    address_rewrites: tuple[Rewrite, ...]
    voter_rewrites: tuple[Rewrite, ...]
    key_has_repaired_postcode: bool = True
    fold_address_case: bool = False


DEFAULT_RULES = RuleSet(
    address_rewrites=(
        COUNTY_ROAD,
        STATE_ROAD,
        RANCH_ROAD,
        HIGHWAY,
        MC,
        DOUBLE_SPACE,
        DOUBLE_SPACE,
    ),
    voter_rewrites=(COUNTY_ROAD, RANCH_ROAD, STATE_ROAD, HIGHWAY, DOUBLE_SPACE, MC),
)
SCRIPT_RULES = RuleSet(
    address_rewrites=(COUNTY_ROAD, STATE_ROAD, RANCH_ROAD, MC, DOUBLE_SPACE),
    voter_rewrites=(COUNTY_ROAD, STATE_ROAD, RANCH_ROAD, MC, DOUBLE_SPACE),
    key_has_repaired_postcode=False,
)
RULE_SETS = {
    "default": DEFAULT_RULES,
    "script": SCRIPT_RULES,
    "folded": replace(DEFAULT_RULES, fold_address_case=True),
}


def get_rule_set(name: str) -> RuleSet:
    """Look up a rule set by name."""
    if name not in RULE_SETS:
        raise ValueError(f"unknown rule set {name!r}; choose from {sorted(RULE_SETS)}")
    return RULE_SETS[name]


def join_with_spaces(*parts: Column | str) -> Column:
    """Concatenate the parts with single spaces. Nulls are treated as empty strings, so their separators remain."""
    empty = lit("")
    return concat_ws(" ", *(coalesce(part, empty) for part in parts))


def standardize(key: Column, rewrites: tuple[Rewrite, ...]) -> Column:
    """Apply literal, case-sensitive rewrites in order."""
    for search, replacement in rewrites:
        key = F.replace(key, lit(search), lit(replacement))
    return key


def address_key(
    number: Column | str, street: Column | str, postcode: Column | str, rules: RuleSet
) -> Column:
    """Build the join key for an address. Case is preserved unless ``rules.fold_address_case`` is set."""
    key = join_with_spaces(number, street, postcode)
    return standardize(
        upper(key) if rules.fold_address_case else key, rules.address_rewrites
    )


def voter_key(address: Column | str, rules: RuleSet) -> Column:
    """Build the join key for a voter by upper-casing the full address and then applying the voter rewrites."""
    return standardize(upper(address), rules.voter_rewrites)


def precinct_key(county_code: Column, precinct: Column) -> Column:
    """Concatenate the county code and the precinct, zero-padded to four characters. Null if the code is null.

    Longer precincts are never truncated, and a leading sign stays in front of the padding.
    """
    sign = regexp_extract(precinct, "^[+-]?", 0)
    padding = repeat(lit("0"), 4 - length(precinct))
    return concat(county_code, sign, padding, substr(precinct, length(sign) + 1))


def key_street(key: Column) -> Column:
    """Extract the house number and street from a key (all but the last six characters)."""
    return left(key, length(key) - 6)


def key_zip(key: Column) -> Column:
    """Extract the ZIP code from a key (the last five characters)."""
    return right(key, lit(5))


def words(text: Column | str) -> Column:
    """Split text on the space character, dropping empty tokens."""
    return array_remove(split(text, " "), "")
