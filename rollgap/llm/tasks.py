"""Helpers for passing text to Python tasks in size-bounded chunks and materializing the results."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollgap.runtime import broadcast_if_small, materialize

CHUNK_BYTES = 2 << 20

_BYTES_PER_KEY = 128
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the config values that threads saw on entry. The last thread to exit restores the original.
_cleanup_users: dict[SparkSession, list[str]] = defaultdict(list)
_cleanup_lock = threading.Lock()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and its Python worker each hold several off-heap copies of a batch.
    """
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "4m"))


def sanitize_text(column: str = "text") -> Column:
    """Return the column as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the two columns used to compare documents."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in non-empty batches whose ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(sizes)]):
            yield batch.slice(start, end - start)


def compute_text_columns(
    compute: Callable[[Iterator[pa.Array]], Iterator[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Return the columns of ``schema``, which ``compute`` yields as a dict for each chunk of a task's ``text`` column.

    Only the text is sent to Python, once for all output columns, and no shuffle is needed.
    """
    struct_type = StructType.fromDDL(schema)
    names = struct_type.fieldNames()

    @arrow_udf(struct_type)
    def compute_from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = iter_chunks(
            (pa.record_batch({"text": texts}) for texts in batches), chunk_bytes
        )
        for columns in compute(chunk["text"] for chunk in chunks):
            yield pa.record_batch(columns).select(names).to_struct_array()

    computed = compute_from_text(sanitize_text())
    return {name: computed[name] for name in names}


def row_key() -> Column:
    """Return a non-null struct of ``doc_id`` and a text hash, which distinguishes rows with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def filter_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep the documents whose ``row_key`` is (``left_semi``) or is not (``left_anti``) in ``keys``.

    ``keys`` is a materialized single-column table. It is broadcast if small enough, to avoid shuffling the texts.
    """
    key_column = f"key_{uuid.uuid4().hex}"
    keys_df = broadcast_if_small(keys.toDF(key_column), keys.count() * _BYTES_PER_KEY)
    return docs.join(keys_df, row_key() == col(key_column), how)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session while any thread is inside this context."""
    with _cleanup_lock:
        _cleanup_users[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _cleanup_users[spark].pop())


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and have Spark delete its upstream shuffle files immediately.

    These files are as large as the corpus and would otherwise remain until the session's next garbage collection.
    """
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping null ids, null labels and ids with conflicting labels."""
    typed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(column).cast("boolean").alias("label"),
    )
    bounds = (
        typed_labels.dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    return bounds.filter("label = highest").drop("highest")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` of the ``consistent_labels`` by hash; return ``doc_id``, ``text`` and ``label``."""
    sample = (
        consistent_labels(labels, column)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return select_id_and_text(docs).join(broadcast(sample), "doc_id")
