"""Splittable WARC reader that verifies record boundaries by following chains of offsets.

A task that starts in the middle of a file cannot distinguish a real record from one quoted inside a payload. Each task
therefore only reports *candidates*: offsets that look like a record start, each with a pointer to its successor. The
real records are the candidates reachable from offset 0. Pointer jumping finds them, first within each file split and
then across splits, using a number of joins that is logarithmic in the number of splits per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from rollgap.llm.warc_format import ArchiveSplit, payload_digest
from rollgap.llm.words import find_sorted_indices
from rollgap.operators.skew import skew_join
from rollgap.runtime import iter_arrow_rows, materialize, get_parallelism
from rollgap.sources.files import list_files, open_file

SPLIT_BYTES = 16 << 20

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _find_split_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with ``jump``, the offset where its chain exits the split, or null if it breaks earlier."""
    for row in iter_arrow_rows(batches):
        with open_file(row["path"]) as file:
            split = ArchiveSplit(file, row["start"], row["end"])
            offsets = np.fromiter(split.candidates(), np.int64)
            jumps = np.array(
                [split.successor(offset) or -1 for offset in offsets.tolist()], np.int64
            )
        while (in_split := (indices := find_sorted_indices(offsets, jumps)) >= 0).any():
            jumps[in_split] = jumps[indices[in_split]]
        paths = pa.repeat(row["path"], len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "jump": pa.array(jumps, mask=jumps < row["end"]),
            }
        )


def _entries(starts: DataFrame, exits: DataFrame, max_splits: int) -> DataFrame:
    """Return the offsets at which the chains beginning at ``starts`` enter each split.

    After pass ``k``, the first ``2 ** k`` entry offsets are known and every pointer advances ``2 ** k`` splits.
    """
    targets = exits.selectExpr("path", "jump AS offset").union(starts)
    pointers = materialize(exits.join(targets, ["path", "offset"], "left_semi"))
    reached = starts
    n_passes = (max_splits - 1).bit_length()
    for remaining_passes in reversed(range(n_passes)):
        reached = materialize(
            reached.union(
                reached.join(pointers, ["path", "offset"]).select("path", "jump")
            )
        )
        if remaining_passes:
            next_hops = pointers.toDF("path", "jump", "further")
            pointers = materialize(
                pointers.join(next_hops, ["path", "jump"]).selectExpr(
                    "path", "offset", "further jump"
                )
            )
    return reached


def _read_split_records(
    path: str, start: int, end: int, payloads: bool
) -> Iterator[dict]:
    with open_file(path) as file:
        for offset, record in ArchiveSplit(file, start, end).records():
            row = {"path": path, "offset": offset, "record_type": "unreadable"}
            if record:
                fields, payload = record.fields, record.payload()
                row |= {
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "refers_to": fields.get("warc-refers-to"),
                    "url": fields.get("warc-target-uri"),
                    "fields": list(fields.items()),
                    "payload": payload if payloads else None,
                    "payload_bytes": len(payload),
                    "payload_digest": payload_digest(payload),
                }
            yield row


def _to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += 1000 + record.get("payload_bytes", 0)
        if n_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    stretch_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in a folder, returning one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all header ``fields``,
    and the record's ``payload``, with ``payload_bytes`` and ``payload_digest`` computed from it. If ``payloads`` is
    false, the ``payload`` column is null, which is sufficient for building an index.

    A corrupt record produces a row of type ``unreadable``. If its end cannot be determined, the rest of the file is
    skipped. Empty files and folders produce no rows. The split size, ``stretch_bytes``, does not affect the result.

    A gzip member may contain many records, for example when an archive was compressed as a whole. They share the
    member's ``offset`` and are streamed by a single task, since a member can only be decompressed from its start. If
    such a member is corrupt, the records read before the error is detected are returned unverified, along with an
    ``unreadable`` row at the same offset.
    """
    files = materialize(
        list_files(spark, folder)
        .where(r"name RLIKE '\\.warc(\\.gz)?$' AND size > 0")
        .drop("name")
    )
    n_splits = ceil(col("size") / stretch_bytes)
    max_splits, total_splits = (
        files.agg(F.max(n_splits), F.sum(n_splits)).fillna(1).first()
    )
    n_tasks = max(total_splits, min(4 * total_splits, get_parallelism(spark)))

    def with_split_end(df: DataFrame, offset_col: str) -> DataFrame:
        end = expr(
            f"least(({offset_col} div {stretch_bytes} + 1) * {stretch_bytes}, size)"
        )
        return df.withColumn("end", end).repartition(n_tasks, "path", offset_col)

    splits = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {stretch_bytes}L)) AS start"
    )
    exits = materialize(
        with_split_end(splits, "start")
        .mapInArrow(_find_split_exits, "path string, offset long, jump long")
        .dropna()
    )
    entries = (
        _entries(files.selectExpr("path", "0L AS offset"), exits, max_splits)
        .join(files, "path")
        .where("offset < size")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_arrow_rows(batches):
            yield from _to_record_batches(
                _read_split_records(row["path"], row["offset"], row["end"], payloads)
            )

    return with_split_end(entries, "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, and add its headers as ``original_fields``.

    These columns are null if the response is not in ``records``. The input is scanned three times, so persist it first.
    """
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.selectExpr(
        "record_id AS refers_to", "fields AS original_fields", *payload_cols
    )
    revisits = skew_join(
        records.where(is_revisit).drop(*payload_cols), originals, ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
