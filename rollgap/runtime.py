"""Session helpers: the shared scratch directory, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count
from pyspark.sql.datasource import DataSourceArrowWriter

BROADCAST_BYTES = 64 << 20

# Maximum number of rows that a graph or tree step passes to one Python task.
TASK_ROWS = 200_000

# Compression codec for scratch and stored tables. Snappy, the default, compresses keys and numbers poorly.
COMPRESSION = "zstd"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("rollgap").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; a cluster without one is refused, because files on one machine
    would be lost with that machine.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="rollgap-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/rollgap/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss.

    Loops must use ``materialize`` instead. A checkpoint retains Spark's size estimate, which every join multiplies, and
    after a dozen iterations the estimate has so many digits that query planning takes minutes.
    """
    get_shared_dir(df.sparkSession)
    # toDF assigns new expression IDs; otherwise Spark can fail to join the result with its source DataFrame.
    return df.checkpoint().toDF(*df.columns)


def _write_scratch(path: str, df: DataFrame, deltas: bool = False) -> None:
    encoding_options = {
        "parquet.enable.dictionary": "false",
        **({"parquet.writer.version": "v2"} if deltas else {}),
    }
    df.write.options(**encoding_options).parquet(path, compression=COMPRESSION)


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, so downstream steps get column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    _write_scratch(path, df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _metric_columns(metric_exprs: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(aggregate).alias(name)
        for name, aggregate in {"n_rows": "count(*)", **metric_exprs}.items()
    ]


def compute_metrics(df: DataFrame, metric_exprs: Mapping[str, str]) -> dict[str, Any]:
    """Compute ``n_rows`` and the named SQL aggregates of ``df`` in a separate Spark job."""
    return df.agg(*_metric_columns(metric_exprs)).first().asDict()


def write_with_metrics(
    df: DataFrame,
    write_fn: Callable[[DataFrame], None],
    metric_exprs: Mapping[str, str],
) -> dict[str, Any]:
    """Like ``compute_metrics``, but observe the metrics while ``write_fn`` writes ``df``. Retried tasks count once."""
    observation = Observation()
    write_fn(df.observe(observation, *_metric_columns(metric_exprs)))
    return observation.get


def materialize_with_metrics(
    df: DataFrame, metric_exprs: Mapping[str, str] | None = None, deltas: bool = False
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect ``n_rows`` and the named SQL aggregates in the same pass.

    ``deltas`` enables Parquet delta encoding, which suits IDs and short keys.
    """
    path = new_scratch_path(df.sparkSession, "table")
    metrics = write_with_metrics(
        df, partial(_write_scratch, path, deltas=deltas), metric_exprs or {}
    )
    return df.sparkSession.read.schema(df.schema).parquet(path), metrics


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df)
    return materialized_df, metrics["n_rows"]


def checkpoint_measured(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_measured(df, n_rows=count("*"))
    return checkpointed_df, metrics["n_rows"]


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast ``df`` if its measured size is at most ``BROADCAST_BYTES``; otherwise hint a sort-merge join."""
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df.hint("merge")


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work on small data, whose partitions AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few file splits across all cores by its first column. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= n_cores // 2
        else df.repartition(n_cores, df.columns[0])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield Arrow rows as dicts. Intended for rows that each represent a large work item, such as a file or tile."""
    for batch in batches:
        yield from batch.to_pylist()


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``DataFrame.foreachPartition``, but with Arrow batches. Task retries may run ``action`` more than once."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


def run_writer(df: DataFrame, writer: DataSourceArrowWriter) -> None:
    """Write ``df`` and commit or abort, as ``DataFrame.write`` would, but without starting three Python processes."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"message": [cloudpickle.dumps(writer.write(batches))]})

    try:
        writer.commit(
            [
                cloudpickle.loads(row.message)
                for row in df.mapInArrow(write_partition, "message binary").collect()
            ]
        )
    except BaseException:
        writer.abort([])
        raise


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that one action's straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        return [action() for action in actions[:1]] + [
            future.result() for future in futures
        ]
