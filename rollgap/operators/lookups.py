"""Look up residential status, occupancy and coordinates for address keys through an address service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, upper, when

from rollgap.functions.keys import key_street, key_zip
from rollgap.operators.abridging import compact_derived_columns
from rollgap.operators.membership import bloom_prefilter
from rollgap.operators.ordering import first_per_key

REQUEST_COLUMNS = ["street", "zipcode"]
STATUS_COLUMNS = ["residential", "vacant", "active"]
RESPONSE_COLUMNS = [*STATUS_COLUMNS, "ss_lon", "ss_lat"]

# Takes a DataFrame of requests and returns one row of request and response columns per request that has a candidate.
# A provider that can fail also returns a row for each failed request, with the reason in an extra ``error`` column.
Provider = Callable[[DataFrame], DataFrame]


def select_best_candidates(directory: DataFrame) -> DataFrame:
    """Return the best candidate for each request in a postal directory, breaking ties by the earliest entry."""
    return first_per_key(
        directory, REQUEST_COLUMNS, ["candidate_index", "entry_id"]
    ).select(*REQUEST_COLUMNS, *RESPONSE_COLUMNS)


def _filter_to_requests(directory: DataFrame, requests: DataFrame) -> DataFrame:
    return bloom_prefilter(
        directory, REQUEST_COLUMNS, requests.select(REQUEST_COLUMNS)
    ).join(requests, REQUEST_COLUMNS, "left_semi")


def directory_provider(directory: DataFrame) -> Provider:
    """Create a provider backed by a postal directory that ranks candidates only for the requested addresses."""
    return lambda requests: select_best_candidates(
        _filter_to_requests(directory, requests)
    )


def look_up(df: DataFrame, key: str, provider: Provider) -> DataFrame:
    """Add the provider's response for each row's key, and a ``failed`` flag.

    If there is no candidate, ``residential`` is ``invalid`` and the other response columns are null. If the lookup
    failed, all response columns are null.
    """
    requests = df.withColumns(
        {"street": upper(key_street(col(key))), "zipcode": key_zip(col(key))}
    )
    responses = provider(requests.select(*REQUEST_COLUMNS))
    failed_sql = "error IS NOT NULL" if "error" in responses.columns else "false"
    compacted, restore = compact_derived_columns(
        requests, {key: "concat(street, ' ', zipcode)"}
    )
    joined = restore(
        compacted.join(
            responses.selectExpr(
                *REQUEST_COLUMNS, *RESPONSE_COLUMNS, f"{failed_sql} AS _failed"
            ),
            REQUEST_COLUMNS,
            "left",
        )
    )
    residential_sql = "if(_failed IS NULL, 'invalid', residential) AS residential"
    return joined.selectExpr(
        *df.columns, residential_sql, *RESPONSE_COLUMNS[1:], "_failed IS TRUE AS failed"
    )


def find_uncached_keys(
    df: DataFrame, cache: DataFrame | None, key: str, weight_col: str | None = None
) -> DataFrame:
    """Return the distinct keys missing from the cache, with their row count or total weight as ``n_waiting``."""
    key_counts = df.groupBy(key).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("n_waiting")
    )
    return key_counts if cache is None else key_counts.join(cache, key, "left_anti")


def refresh_cache_entries(cached: DataFrame, key: str, provider: Provider) -> DataFrame:
    """Look up cached keys again and add ``changed``. Only a successful lookup with a new status updates an entry."""
    response_cols = [name for name in RESPONSE_COLUMNS if name in cached.columns]
    refreshed = look_up(
        cached.withColumn("_old", struct(*response_cols)).drop(*response_cols),
        key,
        provider,
    )
    status_differs = expr(
        " OR ".join(
            f"NOT {name} <=> _old.{name}"
            for name in STATUS_COLUMNS
            if name in response_cols
        )
    )
    changed = status_differs & ~col("failed")
    updated_cols = {
        name: when(changed, col(name)).otherwise(col(f"_old.{name}"))
        for name in response_cols
    }
    return refreshed.withColumns({**updated_cols, "changed": changed}).select(
        *cached.columns, "changed"
    )
