"""Summary statistics for rows with a cluster label in ``hdb_labels``."""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from rollgap.operators.clustering import NOISE_LABEL


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Return the ``size`` of each cluster, excluding noise."""
    return (
        labelled.filter(col("hdb_labels") != NOISE_LABEL)
        .groupBy("hdb_labels")
        .agg(count("*").alias("size"))
    )


def summarize_cluster_sizes(labelled: DataFrame, large_threshold: int) -> DataFrame:
    """Return one row with counts of labels (including noise), noise rows and large clusters, plus size statistics."""
    counts = (
        labelled.groupBy("hdb_labels")
        .count()
        .selectExpr("*", f"if(hdb_labels != {NOISE_LABEL}, count, NULL) AS size")
    )
    return counts.selectExpr(
        "count(*) AS n_labels",
        "coalesce(sum(count) FILTER (WHERE size IS NULL), 0) AS n_noise",
        "max(size) AS max_size",
        f"count_if(size > {large_threshold}) AS n_large",
        "avg(size) AS mean_size",
        "stddev_pop(size) AS stddev_size",
    )


def auto_bin_count(n: int, value_range: int, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, using exact arithmetic."""
    sturges = (n - 1).bit_length() + 1
    if not iqr:
        return sturges
    width = 2 * Fraction(iqr)
    candidate_counts = range(int(n * value_range / width) + 2)
    return max(
        sturges,
        bisect_left(
            candidate_counts, n * value_range**3, key=lambda bins: (bins * width) ** 3
        ),
    )


def size_histogram(sizes: DataFrame) -> DataFrame:
    """Count integer ``size`` values in equal-width bins from the minimum to the maximum, including empty bins.

    A bin includes its lower edge ``lo``; the last also includes its upper edge ``hi``.
    """
    n, low, high, quartiles = sizes.selectExpr(
        "count(*)",
        "coalesce(min(size), 0)",
        "coalesce(max(size), 0)",
        "percentile(size, array(0.25, 0.75))",
    ).first()
    if high > low:
        n_bins = auto_bin_count(n, high - low, quartiles[1] - quartiles[0])
        bin_expr = expr(
            f"int(least((size - {low}) * {n_bins} DIV {high - low}, {n_bins - 1}))"
        )
    else:
        n_bins, bin_expr = 1, lit(0)
        low, high = low - 0.5, high + 0.5

    def bin_edge(bin_idx: Column) -> Column:
        return low + bin_idx * (high - low) / n_bins

    bin_idx = col("id")
    bins = sizes.sparkSession.range(n_bins if n else 0).select(
        bin_idx.cast("int").alias("bin_no"),
        bin_edge(bin_idx).alias("lo"),
        bin_edge(bin_idx + 1).alias("hi"),
    )
    counts = (
        sizes.select(bin_expr.alias("bin_no"))
        .groupBy("bin_no")
        .agg(count("*").alias("n_clusters"))
    )
    return bins.join(counts, "bin_no", "left").fillna(0, ["n_clusters"])
