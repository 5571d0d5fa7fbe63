"""Parquet storage partitioned by key hash range, so that lookups read only the files containing the requested keys.

Hashing distributes keys evenly, and a key's range can be computed from the key alone. The number of ranges scales with
table size, so the cost per key is about the same for small and large tables. Within a range, rows are sorted by hash
and written in small row groups, so that one small read fetches all columns for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollgap.runtime import broadcast_if_small, union_all

RANGE_BYTES = 1 << 20

# Past this limit, ranges grow in size rather than number and use larger row groups to keep their footers small.
_MAX_RANGE_BITS = 16
_ROW_GROUP_BYTES = 32 << 10

# Every lookup reads a footer, so write statistics for the hash column only.
_MINIMAL_FOOTER_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#key_hash": "true",
}

# Limits on the keys pushed down to the scan, in total and per range. With more keys, little data could be skipped.
_MAX_PUSHDOWN_KEYS = 1024
_MAX_PUSHDOWN_KEYS_PER_RANGE = 4

# Parquet prunes only by the min and max of an IN list, so each key gets its own predicate, up to this many per scan.
_KEYS_PER_SCAN = 64


def range_bits(n_bytes: int) -> int:
    """Return the number of leading hash bits used to partition a table of this size, or 0 if it fits in one range."""
    return min((n_bytes // RANGE_BYTES).bit_length(), _MAX_RANGE_BITS)


def _key_range_columns(keys: Sequence[str], bits: int) -> dict[str, Column]:
    key_hash = xxhash64(*map(F.expr, keys))
    hash_prefix = shiftrightunsigned(key_hash, 64 - _MAX_RANGE_BITS).cast("int")
    return {
        "key_hash": key_hash,
        "key_range": shiftright(hash_prefix, _MAX_RANGE_BITS - bits),
    }


def write_ranges(rows: DataFrame, keys: Sequence[str], bits: int, path: str) -> None:
    """Write rows partitioned by hash range of the SQL expressions ``keys``. Skewed ranges are split across tasks."""
    ranged_df = rows.withColumns(_key_range_columns(keys, bits)).hint(
        "rebalance", "key_range"
    )
    writer = ranged_df.sortWithinPartitions("key_range", "key_hash").write.partitionBy(
        "key_range"
    )
    row_group_bytes = _ROW_GROUP_BYTES if bits < _MAX_RANGE_BITS else RANGE_BYTES
    writer.options(**_MINIMAL_FOOTER_OPTIONS).option(
        "parquet.block.size", row_group_bytes
    ).parquet(path)


def read_ranges(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read the output of ``write_ranges``. The page index is disabled, as the row groups are too small to benefit."""
    reader = spark.read.schema(f"{schema.toDDL()}, key_hash bigint, key_range int")
    return reader.option("parquet.filter.columnindex.enabled", "false").parquet(path)


class KeyFilter:
    """A filter on the distinct values of expressions in ``rows``, for tables with at most ``bits`` range bits.

    The driver collects one row per range that contains a lookup key, plus the key hashes if there are few of them.
    Nothing is collected if ``bits`` is 0.
    """

    def __init__(self, rows: DataFrame, value_exprs: Sequence[str], bits: int):
        self._keys = rows.selectExpr(
            *(f"{expr} AS _wanted{i}" for i, expr in enumerate(value_exprs))
        ).distinct()
        self._bits = bits
        self._ranges = []
        self._named = []
        if not bits:
            return
        n_bytes = octet_length(concat_ws("", *self._keys.columns)) + 16 * (
            len(value_exprs) + 1
        )
        hashed_df = self._keys.withColumns(_key_range_columns(self._keys.columns, bits))
        bounds = array(F.min("key_hash"), F.max("key_hash")).alias("ends")
        stats = (
            hashed_df.groupBy("key_range")
            .agg(bounds, count("*").alias("n"), F.sum(n_bytes).alias("size"))
            .collect()
        )
        self._keys = broadcast_if_small(self._keys, sum(row.size for row in stats))
        self._ranges = [row.key_range for row in stats]
        n_keys = sum(row.n for row in stats)
        if n_keys <= min(_MAX_PUSHDOWN_KEYS, _MAX_PUSHDOWN_KEYS_PER_RANGE << bits):
            pushdown_keys = {
                (row.key_range, key_hash) for row in stats for key_hash in row.ends
            }
            if len(pushdown_keys) < n_keys:
                pushdown_keys = set(
                    map(tuple, hashed_df.select("key_range", "key_hash").collect())
                )
            self._named = sorted(pushdown_keys)

    def prune(self, df: DataFrame, bits: int) -> DataFrame:
        """Prune the output of ``write_ranges`` to the partitions and row groups that may contain the lookup keys."""

        def prune_partitions(range_ids: Sequence[int]) -> DataFrame:
            partition_ids = sorted(
                {range_id >> (self._bits - bits) for range_id in range_ids}
            )
            return (
                df.filter(
                    f"key_range IN ({', '.join(map(str, partition_ids)) or 'NULL'})"
                )
                if bits
                else df
            )

        def prune_row_groups(pushdown_keys: Sequence[tuple[int, int]]) -> DataFrame:
            range_ids, hashes = zip(*pushdown_keys)
            return prune_partitions(range_ids).filter(
                " OR ".join(f"key_hash = {key_hash}L" for key_hash in hashes)
            )

        if 0 < len(self._named) <= _MAX_PUSHDOWN_KEYS_PER_RANGE << bits:
            starts = range(0, len(self._named), _KEYS_PER_SCAN)
            pruned_df = union_all(
                prune_row_groups(self._named[start : start + _KEYS_PER_SCAN])
                for start in starts
            )
        else:
            pruned_df = prune_partitions(self._ranges)
        return pruned_df.drop("key_range", "key_hash")

    def pick(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join ``rows`` to the lookup keys on the SQL expressions ``keys``."""
        conditions = [
            F.expr(f"{key} = {column}")
            for key, column in zip(keys, self._keys.columns, strict=True)
        ]
        if (key_types := [dtype for _, dtype in rows.selectExpr(*keys).dtypes]) != [
            dtype for _, dtype in self._keys.dtypes
        ]:
            raise TypeError(
                f"the wanted keys must be {key_types}, as other types hash differently"
            )
        return rows.join(self._keys, conditions, "left_semi")
