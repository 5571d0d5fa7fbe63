"""Order-dependent operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rollgap.runtime import checkpoint, materialize


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_fn(value_struct, struct(*order)).alias("_row"), *aggregates
    )
    return aggregated.select("*", "_row.*").select(
        *df.columns, *aggregated.columns[len(keys) + 1 :]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), plus any extra aggregates over the key's rows.

    Implemented as an aggregation, so each task shuffles one row per key and streaming DataFrames are supported.
    """
    return _pick_row_per_key(df, keys, order, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``. See ``first_per_key``."""
    return _pick_row_per_key(df, keys, order, max_by, aggregates)


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index per key. ``order`` must be unique within each key.

    A window would sort all rows of a key in one task. Instead, rows are range-partitioned, numbered within each
    partition, and offset by the key's row count in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    run_key = struct(spark_partition_id().alias("_range"), *keys)
    numbered = checkpoint(
        partitioned.withColumns(
            {"_run": run_key, "_count": monotonically_increasing_id()}
        )
    )

    run_stats = numbered.groupBy("_run").agg(
        F.min("_count").alias("first"), count("*").alias("n")
    )
    cumulative_window = Window.partitionBy(*(f"_run.{key}" for key in keys)).orderBy(
        "_run._range"
    )
    offsets = run_stats.select(
        "_run",
        (F.sum("n").over(cumulative_window) - col("n") - col("first")).alias("_shift"),
    )
    return numbered.join(materialize(offsets), "_run").select(
        *df.columns, expr("_count + _shift").alias(output)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row of the same key; null for a key's first row."""
    indexed = with_row_index(df, keys, order, "_index").withColumn(
        "_key", struct(*keys)
    )
    lagged = indexed.select(
        "_key", (col("_index") + 1).alias("_index"), struct(*columns).alias("previous")
    )
    return indexed.join(lagged, ["_key", "_index"], "left").select(
        *df.columns, "previous"
    )


def slice_rows(df: DataFrame, order: Sequence[str], offset: int, n: int) -> DataFrame:
    """Return ``n`` sorted rows from ``offset``. Meant for small previews; use ``with_row_index`` for deep pagination."""
    return df.orderBy(*order).offset(offset).limit(n)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their 1-based ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_rank_by_count(
    df: DataFrame, count_col: str, output: str = "place"
) -> DataFrame:
    """Add each row's rank by descending count: 1 plus the number of rows with a greater count.

    Only the distinct counts are sorted, and counts that sum to N have at most sqrt(2N) + 1 distinct values.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("_n"))
    n_greater = F.sum("_n").over(Window.orderBy(desc(count_col))) - col("_n")
    return df.join(
        histogram.select(count_col, (n_greater + 1).alias(output)), count_col
    ).select(*df.columns, output)
