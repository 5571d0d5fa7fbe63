"""SQL functions for join keys and coordinates. Spark inlines them, so they run as fast as the column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from rollgap.functions import keys
from rollgap.functions.keys import DEFAULT_RULES, RuleSet
from rollgap.functions.projection import STATE_PROJECTION, to_metres


def _function_definitions(
    rules: RuleSet,
) -> dict[str, tuple[str, str, Callable[..., Column]]]:
    """Map each function name to its parameter names, parameter type and the expression builder used by the jobs."""
    return {
        "address_key": (
            "number street postcode",
            "string",
            lambda *parts: keys.address_key(*parts, rules),
        ),
        "voter_key": (
            "number prefix name type zip",
            "string",
            lambda *p: keys.voter_key(keys.join_with_spaces(*p), rules),
        ),
        "address_rewrites": (
            "text",
            "string",
            lambda text: keys.standardize(text, rules.address_rewrites),
        ),
        "voter_rewrites": (
            "text",
            "string",
            lambda text: keys.standardize(text, rules.voter_rewrites),
        ),
        "precinct_key": ("county_code precinct", "string", keys.precinct_key),
        "key_street": ("key", "string", keys.key_street),
        "key_zip": ("key", "string", keys.key_zip),
        "to_metres": ("lon lat", "double", to_metres),
        "to_degrees": ("x y", "double", STATE_PROJECTION.inverse),
    }


def create_functions(spark: SparkSession, rules: RuleSet = DEFAULT_RULES) -> None:
    """Register temporary SQL functions in the session, using the given rule set.

    ``address_key(number, street, postcode)`` and ``voter_key(number, prefix, name, type, zip)`` build join keys, while
    ``address_rewrites(text)`` and ``voter_rewrites(text)`` apply only the rewrites. ``key_street(key)`` and
    ``key_zip(key)`` extract parts of a key, and ``precinct_key(county_code, precinct)`` builds a precinct key.
    ``to_metres(lon, lat)`` projects to a point (``x``, ``y``) in SRID 3081, and ``to_degrees(x, y)`` is its inverse.
    """
    for name, (param_names, param_type, build_expr) in _function_definitions(
        rules
    ).items():
        params = param_names.split()
        args_df = spark.range(0).select(
            *(lit(None).cast(param_type).alias(param) for param in params)
        )
        expr_df = args_df.select(build_expr(*map(col, params)).alias("value"))
        # Generate the SQL body from the analyzed plan to avoid duplicating each rule in SQL.
        body = (
            expr_df._jdf.queryExecution().analyzed().expressions().head().child().sql()
        )
        signature = ", ".join(f"{param} {param_type}" for param in params)
        return_type = expr_df.dtypes[0][1]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS {return_type} RETURN {body}"
        )
