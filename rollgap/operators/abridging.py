"""Shrink shuffles and temporary tables by omitting string values that can be derived from other columns.

A key duplicates the number, street and ZIP columns in the same row. Each derivable column has a SQL expression, and a
value is stored only where it differs from that expression's result. Compaction is therefore lossless, even for
irregular rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join

RestoreFn = Callable[[DataFrame], DataFrame]


def key_part_exprs(key: str) -> tuple[str, str, str]:
    """Return SQL expressions for the first word, the middle words and the last word of a key."""
    first, last = (f"substring_index({key}, ' ', {count})" for count in (1, -1))
    return (
        first,
        f"substr({key}, length({first}) + 2, length({key}) - length({first}) - length({last}) - 2)",
        last,
    )


_NUMBER, _STREET, _ZIP = key_part_exprs("vf_street_address")

# Derivation expressions, grouped by the key column they require.
_KEY_DERIVED_COLUMNS = {
    "oa_street_address": dict(
        zip(
            ("oa_number", "oa_street", "oa_postcode"),
            key_part_exprs("oa_street_address"),
        )
    ),
    "vf_street_address": {"vf_streetno": _NUMBER, "vf_zip5": _ZIP},
}
_FULL_RECORD_DERIVED_COLUMNS = {
    "vf_streettype": f"substring_index({_STREET}, ' ', -1)",
    "vf_streetname": f"""trim(substr(
        {_STREET}, length(vf_streetprefix) + 1, length({_STREET}) - length(vf_streetprefix) - length(vf_streettype)
    ))""",
    "vf_street_address_no_prefix": "upper(concat(vf_streetno, ' ', vf_streetname, ' ', vf_streettype, ' ', vf_zip5))",
    "vf_street_address_no_type": "concat(vf_streetno, ' ', vf_streetname, ' ', vf_zip5)",
}


def compact_derived_columns(
    df: DataFrame, exprs: Mapping[str, str]
) -> tuple[DataFrame, RestoreFn]:
    """Null out values that equal their SQL expression, returning the compacted DataFrame and a restore function.

    An expression may reference columns derived by earlier ones. Restoring after an outer join is safe as long as each
    expression evaluates to null for an all-null row.
    """

    def restore(compact_df: DataFrame) -> DataFrame:
        for name, expr in exprs.items():
            compact_df = compact_df.withColumn(
                name, F.expr(f"if({name} IS NULL, {expr}, {name}.{name})")
            )
        return compact_df

    overrides = {
        name: F.expr(f"if({name} <=> {expr}, NULL, struct({name}))")
        for name, expr in exprs.items()
    }
    return df.withColumns(overrides), restore


def _get_derivation_exprs(df: DataFrame) -> dict[str, str]:
    columns = set(df.columns)
    exprs = {
        name: sql
        for key in _KEY_DERIVED_COLUMNS
        for name, sql in _KEY_DERIVED_COLUMNS[key].items()
        if {key, name} <= columns
    }
    if columns >= {
        "vf_street_address",
        "vf_streetno",
        "vf_zip5",
        "vf_streetprefix",
        *_FULL_RECORD_DERIVED_COLUMNS,
    }:
        exprs |= _FULL_RECORD_DERIVED_COLUMNS
    return exprs


def compact_keyed_rows(df: DataFrame) -> tuple[DataFrame, RestoreFn]:
    """Apply ``compact_derived_columns`` to all columns that can be derived from the address key or voter key."""
    return compact_derived_columns(df, _get_derivation_exprs(df))


def compact_voters(df: DataFrame) -> tuple[DataFrame, RestoreFn]:
    """Compact like ``compact_keyed_rows``, and also pack the remaining voter string columns into one.

    Packing saves space because the per-field overhead exceeds the size of most values.
    """
    exprs = _get_derivation_exprs(df)
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.startswith("vf_") and name.isidentifier()
    ]
    packed_cols = [
        name for name in string_cols if name not in (*exprs, "vf_street_address")
    ]
    if len(packed_cols) < 2:
        return compact_derived_columns(df, exprs)
    split_expr = F.expr("split(_joined, ';')")
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(packed_cols)
    }
    packed_df = df.withColumn(
        "_joined", array_join(array(*packed_cols), ";", "")
    ).withColumn("_fields", split_expr)
    compact_df, restore = compact_derived_columns(packed_df, field_exprs | exprs)
    return compact_df.drop("_fields"), lambda result_df: restore(
        result_df.withColumn("_fields", split_expr)
    ).drop("_joined", "_fields")
