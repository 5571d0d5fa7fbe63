"""A persistent cache of address service responses, to avoid paying for the same key twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, upper, when, xxhash64

from rollgap.functions.geometry import is_valid_lonlat, make_vertex
from rollgap.functions.keys import key_street, key_zip
from rollgap.functions.projection import WGS84
from rollgap.operators.lookups import (
    Provider,
    look_up,
    find_uncached_keys,
    refresh_cache_entries,
)
from rollgap.runtime import materialize, materialize_with_metrics
from rollgap.sources.schemas import SCHEMAS, schema_ddl
from rollgap.sources.warehouse import Warehouse


class LookupCache:
    """The ``validation_cache`` or ``geocode_cache`` table, with one row per key.

    A cache that does not exist yet is seeded with ``initial``, or created empty. Each row holds the response, the
    street and ZIP parsed from the key, the point geometry, and the run that requested it (``added_by``). Failed
    lookups are not cached, so they are retried later.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, initial: DataFrame | None = None
    ):
        self.warehouse = warehouse
        self.name = name
        self.key, *self.fields = SCHEMAS[name]
        if not warehouse.exists(name):
            df = (
                warehouse.spark.createDataFrame([], schema_ddl(name))
                if initial is None
                else initial
            )
            warehouse.replace(
                name,
                self._entries(
                    df.dropDuplicates([self.key]).withColumn("added_by", lit(None))
                ),
            )

    def read(self) -> DataFrame:
        """Return all cache entries."""
        return self.warehouse.read(self.name)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the entries for the keys in ``df``. Looking up a few keys scans only a fraction of a large cache."""
        return self.warehouse.read_among(self.name, [self.key], df)

    def refresh(self, df: DataFrame, provider: Provider, added_by: str) -> DataFrame:
        """Look up the uncached keys in ``df``, append the responses atomically, and return them."""
        return self._add(
            find_uncached_keys(df, self.read(), self.key), provider, added_by
        )

    def refresh_batch(
        self, df: DataFrame, provider: Provider, added_by: str
    ) -> DataFrame:
        """Like ``refresh``, but for micro-batches: read only the parts of the cache that may contain their keys."""
        self.warehouse.compact(self.name)
        return self._add(
            find_uncached_keys(df, self.among(df), self.key), provider, added_by
        )

    def renew(
        self,
        provider: Provider,
        added_by: str | None = None,
        bucket: int = 0,
        n_buckets: int = 1,
    ) -> DataFrame:
        """Re-query the keys in one ``bucket``, store changed statuses, and return the entries with a ``changed`` flag.

        Keys are bucketed by a hash of their request, so spellings that map to the same request are billed once. If
        ``added_by`` is given, it is set on the changed entries. A failed lookup leaves its entry unchanged.
        """
        entries = self.read().filter(
            pmod(xxhash64(upper("street"), "zipcode"), lit(n_buckets)) == bucket
        )
        refreshed = refresh_cache_entries(
            entries.select(self.key, *self.fields, "added_by"), self.key, provider
        )
        added_by_col = coalesce(when(col("changed"), added_by), "added_by")
        refreshed, metrics = materialize_with_metrics(
            refreshed.withColumn("added_by", added_by_col), {"n": "count_if(changed)"}
        )
        if metrics["n"]:
            changed = self._entries(refreshed.filter("changed"))
            self.warehouse.revise(
                self.name, entries.join(changed, self.key, "left_semi"), changed
            )
        return refreshed

    def _add(self, pending: DataFrame, provider: Provider, added_by: str) -> DataFrame:
        keys = materialize(pending.select(self.key))
        responses = (
            look_up(keys, self.key, provider)
            .filter("NOT failed")
            .withColumn("added_by", lit(added_by))
        )
        return self.warehouse.append(self.name, self._entries(responses))

    def _entries(self, responses: DataFrame) -> DataFrame:
        key = col(self.key)
        lon = col("ss_lon")
        lat = col("ss_lat")
        return responses.select(
            key,
            key_street(key).alias("street"),
            key_zip(key).alias("zipcode"),
            *self.fields,
            when(is_valid_lonlat(lon, lat), make_vertex(lon, lat)).alias("geom"),
            lit(WGS84).alias("srid"),
            col("added_by").cast("string"),
        )
