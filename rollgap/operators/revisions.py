"""Changes to a table of distinct rows, represented as full-row insertions (``_weight`` 1) and retractions (-1).

A retraction carries all of the row's values, so a change can be looked up by any column and identifies the row it
removes. Comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

WEIGHT_COLUMN = "_weight"


def consolidate_revisions(revisions: DataFrame) -> DataFrame:
    """Sum the weights of each distinct row and drop rows whose net weight is zero."""
    columns = [name for name in revisions.columns if name != WEIGHT_COLUMN]
    return (
        revisions.groupBy(*columns)
        .agg(F.sum(WEIGHT_COLUMN).cast("int").alias(WEIGHT_COLUMN))
        .filter(f"{WEIGHT_COLUMN} != 0")
    )


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the revisions from ``before`` to ``after``, in the columns of ``before``. Rows must be distinct in each."""
    insertions = after.select(*before.columns, lit(1))
    return consolidate_revisions(
        before.withColumn(WEIGHT_COLUMN, lit(-1)).union(insertions)
    )


def apply_revisions(df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the revisions to ``df``, which is not shuffled as long as the revisions are small."""
    net_revisions = consolidate_revisions(revisions)
    row_struct = struct(*df.columns)
    retractions = net_revisions.filter(f"{WEIGHT_COLUMN} < 0").select(
        row_struct.alias("_removed")
    )
    retained = df.join(retractions, row_struct == col("_removed"), "left_anti")
    return retained.unionByName(
        net_revisions.filter(f"{WEIGHT_COLUMN} > 0").drop(WEIGHT_COLUMN)
    )
