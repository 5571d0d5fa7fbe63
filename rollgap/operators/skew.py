"""Data skew helpers that prevent a hot key from being processed by a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from rollgap.runtime import checkpoint

MAX_BROADCAST_KEYS = 10_000


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key of ``df`` across tasks.

    AQE splits a join only if both sides come directly from a shuffle and no later step relies on the join's
    partitioning. Neither holds when rows are joined to an aggregate on the same key. Adding a hash as an extra join
    key gives this join its own shuffles and a cheap leading sort column. Key types must match on both sides.
    """
    extra_key, join_keys = xxhash64(*keys), ["_hash", *keys]
    if dict(df.dtypes).get(keys[0]) == "bigint":
        # A bigint sorts as cheaply as its hash, which would take up half of a narrow row. A boolean compresses well.
        extra_key, join_keys = extra_key == 0, [*keys, "_hash"]
    left, right = (side.withColumn("_hash", extra_key) for side in (df, other))
    return left.join(right, join_keys, how).drop("_hash")


def split_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of keys with at most ``limit`` rows and the rows of skewed keys (None if there are none).

    Up to ``max_broadcast_keys`` skewed keys are broadcast, so that the rows are split without a shuffle.
    """
    skewed_keys = df.groupBy(*keys).count().filter(col("count") > limit).drop("count")
    collected_keys = skewed_keys.limit(max_broadcast_keys + 1).toArrow()
    if not collected_keys.num_rows:
        return df, None
    if collected_keys.num_rows <= max_broadcast_keys:
        skewed_keys = broadcast(df.sparkSession.createDataFrame(collected_keys))
    else:
        skewed_keys = checkpoint(skewed_keys)
    return skew_join(df, skewed_keys, keys, "left_anti"), skew_join(
        df, skewed_keys, keys, "left_semi"
    )


def dedupe_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch. Streaming deduplication has no such map-side step before its shuffle."""

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(dedupe_batches, df.schema)
