"""Single-pass approximate aggregations that shuffle a fixed-size sketch per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Return a mergeable HyperLogLog aggregate. Values are hashed first because the sketch would skip ``''``."""
    return hll_sketch_agg(xxhash64(column), _LOG2_BUCKETS)


def estimate_heavy_hitters(df: DataFrame, key: str, n_counters: int) -> DataFrame:
    """Return an ``estimate`` per key that undercounts by at most N / (n_counters + 1) for N rows; omitted keys count as 0.

    Each task maintains a Misra-Gries summary, and the summaries are merged by summing (Agarwal et al., 2012).
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            totals = (
                pa.Table.from_batches([*summary, batch])
                .group_by(key, use_threads=False)
                .aggregate([("n", "sum")])
            )
            counts = totals["n_sum"].to_numpy()
            if len(counts) > n_counters:
                counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            summary = (
                pa.table([totals[key], counts], schema=batch.schema)
                .filter(counts > 0)
                .to_batches()
            )
        yield from summary

    unit_counts = df.selectExpr(key, "1L AS n")
    return (
        unit_counts.mapInArrow(summarize_partition, unit_counts.schema)
        .groupBy(key)
        .agg(F.sum("n").alias("estimate"))
    )
