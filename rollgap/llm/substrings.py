"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix needs only the suffixes that
start with it (Mansour et al., 2011). Prefixes are extended until each is shared by few enough suffixes, then hash
partitioned into groups that fit in a task. A single shuffle co-locates each group, and its task builds the subtrees and
reports the repeats. See ``suffix_trees`` for the tree structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, struct

from rollgap.llm.parcels import shuffle_and_reduce
from rollgap.llm.suffix_trees import ANCHOR_WORDS, Windows, find_cross_document_repeats
from rollgap.llm.tasks import (
    iter_chunks,
    select_id_and_text,
    materialize_and_clean_shuffle,
)
from rollgap.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    find_sorted_indices,
    segment_sums,
)
from rollgap.runtime import get_parallelism

WINDOW_WORDS = 13
WINDOWS_PER_GROUP = 750_000

# A prefix is skewed if it would fill an eighth of a group, as detected by its sample count reaching the threshold.
_PREFIXES_PER_GROUP = 8
_SKEW_SAMPLE_THRESHOLD = 32
_CHUNK_BYTES = 4 << 20

# Limits the size of the plan, which is broadcast and takes 16 bytes per prefix.
_MAX_PREFIXES = 1 << 21

# A span begins at word offset ``start`` in its document; ``version`` distinguishes rows with the same id. A record is
# either a known repeat (``end`` > 0) or a suffix tree leaf with its ``words``.
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("n_before", pa.int32()),
        ("words", pa.string()),
        ("group", pa.int32()),
    ]
)


@dataclass(frozen=True)
class _Partitioning:
    """The sorted skewed prefixes to extend (``crowded``) and the id of a document containing each (``witnesses``)."""

    n_groups: int
    crowded: np.ndarray
    witnesses: np.ndarray


def _plan_partitioning(
    docs: DataFrame, window_words: int, group_windows: int
) -> _Partitioning:
    """Detect skewed prefixes from a uniform sample, much as a range partitioner estimates its bounds.

    The sample affects only how balanced the groups are, never the result. There are at most eight skewed prefixes of
    each length per group, so the plan takes a few hundred bytes per task. If there are more than ``_MAX_PREFIXES``,
    the least skewed ones are not split and their groups grow larger.
    """
    stride = max(group_windows // (_PREFIXES_PER_GROUP * _SKEW_SAMPLE_THRESHOLD), 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in iter_chunks(batches):
            windows = Windows.of(chunk["text"], window_words)
            sample_indices = np.flatnonzero(
                rng.random(len(windows.starts)) * stride < 1
            )
            doc_ids = chunk["doc_id"].take(
                windows.words.owners()[windows.starts[sample_indices]]
            )
            # Null represents the empty prefix, whose count is the total sample size.
            yield pa.record_batch(
                {"prefix": pa.nulls(len(sample_indices), pa.int64()), "doc_id": doc_ids}
            )
            for prefixes in windows.prefixes(sample_indices):
                yield pa.record_batch(
                    {"prefix": prefixes.view(np.int64), "doc_id": doc_ids}
                )

    prefix_counts = (
        docs.mapInArrow(sample_prefixes, "prefix long, doc_id long")
        .groupBy("prefix")
        .agg(count("*").alias("n"), F.min("doc_id").alias("witness"))
        .filter(col("n") >= _SKEW_SAMPLE_THRESHOLD)
        .orderBy(desc("n"), "prefix")
        .limit(_MAX_PREFIXES)
        .toArrow()
    )
    n_windows = stride * (pc.max(prefix_counts["n"]).as_py() or 0)
    skewed = prefix_counts.drop_null()
    prefixes = skewed["prefix"].to_numpy().view(np.uint64)
    order = np.argsort(prefixes)
    n_groups = max(n_windows // group_windows + 1, get_parallelism(docs.sparkSession))
    return _Partitioning(n_groups, prefixes[order], skewed["witness"].to_numpy()[order])


def _build_suffix_records(
    chunk: pa.RecordBatch, window_words: int, plan: _Partitioning
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's known repeats and its remaining suffixes, each tagged with its group."""
    windows = Windows.of(chunk["text"], window_words)
    row_indices = windows.words.owners()[windows.starts]

    def get_location_columns(first_windows: np.ndarray) -> dict:
        rows = chunk.select(["doc_id", "version"]).take(row_indices[first_windows])
        start = (
            windows.starts[first_windows]
            - windows.words.bounds[row_indices[first_windows]]
        )
        return {"doc_id": rows["doc_id"], "version": rows["version"], "start": start}

    # A window that is skewed at full length cannot be split further. Any occurrence in a document with a higher id
    # than its witness is a known repeat and needs no suffix tree.
    prefixes, skewed_windows = windows.shortest_prefixes(plan.crowded)
    witness_ids = plan.witnesses[
        find_sorted_indices(plan.crowded, prefixes[skewed_windows])
    ]
    known_repeats = skewed_windows[
        chunk["doc_id"].to_numpy()[row_indices[skewed_windows]] > witness_ids
    ]
    first_windows, lengths = windows.stretches(known_repeats)
    spans = get_location_columns(first_windows)
    repeats = {
        "end": spans["start"] + lengths,
        "n_before": 0 * lengths,
        "words": pa.repeat("", len(first_windows)),
    }
    yield pa.record_batch(
        {**spans, **repeats, "group": spans["doc_id"].to_numpy() % plan.n_groups},
        _RECORD_SCHEMA,
    )

    groups = prefixes % np.uint64(plan.n_groups)
    first_windows, lengths = windows.stretches(
        np.delete(np.arange(len(groups)), known_repeats), windows.anchors, groups
    )
    suffixes = {
        "n_before": (windows.anchors - windows.starts)[first_windows],
        "words": windows.text(first_windows, lengths),
    }
    yield pa.record_batch(
        {
            **get_location_columns(first_windows),
            **suffixes,
            "end": 0 * lengths,
            "group": groups[first_windows],
        },
        _RECORD_SCHEMA,
    )


def _find_repeated_spans(
    docs: DataFrame, window_words: int, plan: _Partitioning
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of repeated word spans for each document that has any. Spans may overlap."""

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield from _build_suffix_records(chunk, window_words, plan)

    def find_group_repeats(group: pa.Table) -> pa.Table:
        leaves = group.filter(pc.equal(group["end"], 0))
        suffixes = TokenizedTexts.of(leaves["words"].combine_chunks())
        leaf_indices, starts, ends = find_cross_document_repeats(
            suffixes,
            leaves["n_before"].to_numpy(),
            leaves["doc_id"].to_numpy(),
            window_words,
        )
        rows = leaves.select(["doc_id", "version", "start"]).take(leaf_indices)
        offsets = rows["start"].to_numpy()
        spans = pa.table(
            [rows["doc_id"], rows["version"], offsets + starts, offsets + ends],
            schema=_SPAN_SCHEMA,
        )
        return pa.concat_tables(
            [
                spans,
                group.select(_SPAN_SCHEMA.names).filter(pc.greater(group["end"], 0)),
            ]
        )

    return materialize_and_clean_shuffle(
        shuffle_and_reduce(
            docs,
            partition_suffixes,
            _RECORD_SCHEMA,
            plan.n_groups,
            find_group_repeats,
            "doc_id long, version int, start int, end int",
        )
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .selectExpr("doc_id", "version", "spans.start AS starts", "spans.end AS ends")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        offsets = np.repeat(
            words.bounds[:-1],
            pc.list_value_length(chunk["starts"]).fill_null(0).to_numpy(),
        )
        is_removed = words.covered(
            *(offsets + chunk[name].flatten().to_numpy() for name in ("starts", "ends"))
        )

        removed_indices = np.flatnonzero(is_removed)
        row_indices = words.owners()[removed_indices]
        run_starts = np.flatnonzero(
            (np.diff(removed_indices, prepend=-2) != 1)
            | (np.diff(row_indices, prepend=-1) != 0)
        )
        starts = (removed_indices - words.bounds[row_indices])[run_starts]
        spans = pa.record_batch(
            {
                "start": starts,
                "end": starts + np.diff(run_starts, append=len(removed_indices)),
            }
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": words.joined(
                    np.flatnonzero(~is_removed),
                    lengths_to_offsets(~is_removed)[words.bounds],
                ),
                "n_words": words.counts(),
                "n_removed": segment_sums(is_removed, words.bounds),
                "removed": to_list_array(
                    spans.to_struct_array(),
                    np.searchsorted(removed_indices[run_starts], words.bounds),
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_windows: int = WINDOWS_PER_GROUP,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; matches are evaluated against the original input. The
    result has one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (the maximal repeats as word offsets ``start`` and exclusive ``end``). Other columns
    are dropped.

    A null or empty text has no words, and a very long text is loaded in full by a single task. Repeats within a
    document or between rows with the same id are kept. Rows with a null id neither lose words nor cause removals from
    other rows. Empty input produces empty output. ``group_windows`` is the approximate number of windows a task indexes
    at once; it does not affect the result.
    """
    if window_words < ANCHOR_WORDS:
        raise ValueError(f"window_words must be at least {ANCHOR_WORDS}")
    versioned_df = select_id_and_text(docs).withColumn("version", F.hash("text"))
    non_null_id_df = versioned_df.filter("doc_id IS NOT NULL")
    join_keys = ["doc_id", "version"]
    plan = _plan_partitioning(non_null_id_df, window_words, group_windows)
    # Use a shuffle hash join to avoid sorting the texts. Each task holds the spans for a few groups' worth of windows.
    n_partitions = max(plan.n_groups // 4, get_parallelism(docs.sparkSession))
    spans_df = (
        _find_repeated_spans(non_null_id_df, window_words, plan)
        .repartition(n_partitions, *join_keys)
        .hint("shuffle_hash")
    )
    return (
        versioned_df.repartition(n_partitions, *join_keys)
        .join(spans_df, join_keys, "left")
        .mapInArrow(
            _remove_spans,
            "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
        )
    )
