"""Shuffle large numbers of small records as compressed Arrow batches, called parcels.

Using one Spark row per record would cost several times the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PARCEL_SCHEMA = "group long, parcel binary"

# Approximate minimum size for good compression. A task buffers one parcel per reducer, so the reducer count is capped.
_PARCEL_BYTES = 32 << 10
MOST_RECEIVERS = 2048

Batches = Iterator[pa.RecordBatch]


def pack_records(records: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
    """Serialize and compress records into one row per group, preserving their order within each group."""
    order = np.argsort(groups, kind="stable")
    records, groups = records.take(order), groups[order].astype(np.int64)
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    slices = (
        records.slice(start, end - start)
        for start, end in pairwise([*group_starts, len(groups)])
    )
    parcels = pa.array(
        (zstandard.compress(batch.serialize(), 1) for batch in slices), pa.binary()
    )
    return pa.record_batch({"group": groups[group_starts], "parcel": parcels})


def unpack_records(parcels: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress and deserialize rows produced by ``pack_records``."""
    payloads = (
        zstandard.decompress(parcel.as_buffer()) for parcel in parcels["parcel"]
    )
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(data, schema) for data in payloads], schema
    ).combine_chunks()


def pack_buffered(
    records: Iterable[pa.RecordBatch], n_reducers: int, modulus: int
) -> Batches:
    """Buffer records and pack them by ``group % modulus``, flushing whenever there is enough data for all reducers."""
    buffer, n_bytes = [], 0
    for batch in chain(records, [None]):
        if batch is not None:
            buffer.append(batch)
            n_bytes += batch.nbytes
        if buffer and (
            batch is None or n_bytes >= min(n_reducers, MOST_RECEIVERS) * _PARCEL_BYTES
        ):
            combined = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield pack_records(combined, combined["group"].to_numpy() % modulus)


def _repartition_by_group(parcels: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition with ``group`` as the partition id. Hash partitioning would leave a third of the partitions empty."""
    return parcels.repartitionById(n_partitions, col("group").cast("int"))


def _map_groups(
    parcels: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def reduce_partition(batches: Batches) -> Batches:
        slices = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(
                [
                    *np.flatnonzero(np.diff(batch["group"].to_numpy(), prepend=-1)),
                    len(batch),
                ]
            )
        )
        for _, group_slices in groupby(slices, lambda batch: batch["group"][0].as_py()):
            yield from reduce_fn(pa.Table.from_batches(group_slices)).to_batches()

    return parcels.mapInArrow(reduce_partition, schema)


def reduce_by_group(
    parcels: DataFrame,
    n_groups: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the parcels of each group. The caller must ensure that each group fits in one task."""
    return _map_groups(_repartition_by_group(parcels, n_groups), reduce_fn, schema)


def shuffle_and_reduce(
    df: DataFrame,
    map_fn: Callable[[Batches], Batches],
    record_schema: pa.Schema,
    n_groups: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Map ``df`` to records with ``map_fn``, then apply ``reduce_fn`` to each ``group``, for any number of groups.

    With more groups than reducers, packing by group would shrink parcels towards a single record. Instead, each reducer
    receives several groups together and separates them with a local sort that can spill to disk.
    """
    n_partitions = min(n_groups, MOST_RECEIVERS)
    parcels = _repartition_by_group(
        df.mapInArrow(
            lambda batches: pack_buffered(map_fn(batches), n_partitions, n_partitions),
            PARCEL_SCHEMA,
        ),
        n_partitions,
    )

    def repack_by_group(batches: Batches) -> Batches:
        unpacked = (
            batch
            for packed in batches
            for batch in unpack_records(packed, record_schema).to_batches()
        )
        return pack_buffered(unpacked, n_groups // n_partitions + 1, n_groups)

    if n_groups > n_partitions:
        parcels = parcels.mapInArrow(
            repack_by_group, PARCEL_SCHEMA
        ).sortWithinPartitions("group")
    return _map_groups(
        parcels,
        lambda group_parcels: reduce_fn(unpack_records(group_parcels, record_schema)),
        output_schema,
    )
