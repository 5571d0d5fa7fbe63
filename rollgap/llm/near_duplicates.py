"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Sets with too many unshared shingles cannot reach the threshold and are pruned. This removes most of a corpus.
3. The remaining sets are grouped by similarity and joined through a token-group matrix; see ``token_groups``.

No step introduces false negatives. Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollgap.llm.parcels import (
    PARCEL_SCHEMA,
    reduce_by_group,
    pack_records,
    unpack_records,
)
from rollgap.llm.shingles import shingle_sets
from rollgap.llm.tasks import (
    row_key,
    filter_by_row_key,
    materialize_and_clean_shuffle,
    compute_text_columns,
    sanitize_text,
)
from rollgap.llm.token_groups import (
    SETS_PER_GROUP,
    open_groups,
    place,
    assign_groups_by_content,
    find_candidate_group_pairs,
    materialize_groups,
)
from rollgap.llm.words import to_object_array
from rollgap.operators.components import connected_components
from rollgap.operators.skew import skew_join
from rollgap.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    get_parallelism,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SET_KEY = ["set_hash", "set_check", "n_shingles"]
_SIGNATURE_TOKENS = 9
_BYTES_PER_WANTED_ROW = 128

# Extra fraction of the hash range that the prefilter scans, beyond the fraction of unshared tokens needed to prune.
_PREFILTER_MARGIN = Fraction(3, 20)
_PREFILTER_TOKENS_PER_TASK = 1_000_000
_POSTINGS_SCHEMA = pa.schema({"token": pa.uint32(), "node": pa.int64()})
_UNIQUE_COUNTS_SCHEMA = pa.schema({"node": pa.int64(), "n_alone": pa.int64()})
_SHARED = -1


def _id_sort_key() -> Column:
    """Return a sort key that orders row keys by id, nulls last."""
    return struct(col("key.doc_id").isNull(), "key")


def _compute_set_signatures(
    texts: DataFrame, size: int, sample_fraction: Fraction
) -> DataFrame:
    """Compute each row's ``node`` id, set hash, set size, smallest tokens, and all tokens in the ``low`` hash range."""
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for sets in (shingle_sets(batch, size) for batch in batches):
            digests = np.frombuffer(
                b"".join(xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets),
                "<i8",
            )
            yield {
                "set_hash": digests[0::2],
                "set_check": digests[1::2],
                "n_shingles": [len(tokens) for tokens in sets],
                "signature": pa.array(
                    [tokens[:_SIGNATURE_TOKENS] for tokens in sets],
                    pa.list_(pa.int64()),
                ),
                "low": [
                    tokens[tokens <= max_hash].astype("<i8").tobytes()
                    for tokens in sets
                ],
            }

    columns = compute_text_columns(
        compute_signatures,
        "set_hash long, set_check long, n_shingles long, signature array<long>, low binary",
    )
    return (
        texts.withColumns(columns)
        .drop("text")
        .withColumn("node", monotonically_increasing_id())
    )


def _count_unshared_tokens(sets: DataFrame, n_tokens: int) -> DataFrame:
    """Compute ``n_alone`` per ``node``: a lower bound on how many of its ``low`` tokens occur in no other set.

    Every set emits all of its tokens in that hash range, so a token seen only once is globally unique. Only 32 bits of
    each token are compared within a partition, but a collision can only make a token appear shared.
    """
    n_groups = max(
        n_tokens // _PREFILTER_TOKENS_PER_TASK + 1, get_parallelism(sets.sparkSession)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = to_object_array(batch["low"])
            node_ids = np.repeat(
                batch["node"].to_numpy(), [len(buffer) // 8 for buffer in buffers]
            )
            tokens = pd.Index(np.frombuffer(b"".join(buffers), "<u8"))
            # Emit each token once per batch, no matter how many sets in the batch contain it.
            is_first = ~tokens.duplicated()
            node_ids = np.where(tokens.duplicated(keep=False), _SHARED, node_ids)
            high_bits, low_bits = np.divmod(tokens.to_numpy()[is_first], 1 << 32)
            yield pack_records(
                pa.record_batch(
                    [low_bits.astype(np.uint32), node_ids[is_first]], _POSTINGS_SCHEMA
                ),
                high_bits % n_groups,
            )

    def count_unshared(parcels: pa.Table) -> pa.Table:
        tokens, node_ids = (
            column.to_numpy()
            for column in unpack_records(parcels, _POSTINGS_SCHEMA).columns
        )
        nodes, counts = np.unique(
            node_ids[~pd.Index(tokens).duplicated(keep=False)], return_counts=True
        )
        return pa.table(
            pack_records(
                pa.record_batch([nodes, counts], _UNIQUE_COUNTS_SCHEMA),
                nodes % n_groups,
            )
        )

    def sum_counts(parcels: pa.Table) -> pa.Table:
        totals = (
            unpack_records(parcels, _UNIQUE_COUNTS_SCHEMA)
            .group_by("node", use_threads=False)
            .aggregate([("n_alone", "sum")])
        )
        return totals.rename_columns({"n_alone_sum": "n_alone"})

    partial_counts = reduce_by_group(
        sets.select("node", "low").mapInArrow(emit_postings, PARCEL_SCHEMA),
        n_groups,
        count_unshared,
        PARCEL_SCHEMA,
    )
    return reduce_by_group(
        partial_counts, n_groups, sum_counts, "node long, n_alone long"
    )


class _SimilarityJoin:
    """Shared preprocessing for finding connected components and similar pairs.

    ``rows`` has one row per document and ``nodes`` one per distinct shingle set. For the candidate nodes that pass the
    prefilter, ``sets`` holds the ``shingles`` and ``families`` holds the ``family`` and set size.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        max_distance = 1 - self.threshold
        texts = docs.select(row_key().alias("key"), sanitize_text())
        sample_fraction = min(max_distance + _PREFILTER_MARGIN, 1)
        signatures = materialize(
            _compute_set_signatures(texts, shingle_words, sample_fraction)
        )
        first_row = min_by(struct("node", "key", "signature"), _id_sort_key()).alias(
            "first"
        )
        self.rows = signatures.select("key", *_SET_KEY)
        self.nodes = materialize_and_clean_shuffle(
            signatures.where("n_shingles > 0")
            .groupBy(*_SET_KEY)
            .agg(first_row)
            .select(*_SET_KEY, "first.*")
        )

        n_tokens = int(
            sample_fraction * (self.nodes.agg(F.sum("n_shingles")).first()[0] or 0)
        )
        unshared_counts = _count_unshared_tokens(
            signatures.join(self.nodes.hint("shuffle_hash"), "node", "left_semi"),
            n_tokens,
        )
        is_candidate = (
            coalesce("n_alone", lit(0)) * max_distance.denominator
            <= col("n_shingles") * max_distance.numerator
        )
        candidates = materialize_and_clean_shuffle(
            self.nodes.join(unshared_counts, "node", "left").where(is_candidate)
        )
        self.sets, self.families = run_concurrently(
            docs.sparkSession,
            lambda: materialize_and_clean_shuffle(
                _fetch_shingle_sets(texts, candidates, shingle_words)
            ),
            lambda: materialize(_assign_families(candidates)),
        )


def _fetch_shingle_sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for batch in batches:
            yield {
                "shingles": [
                    tokens.astype("<i8").tobytes()
                    for tokens in shingle_sets(batch, size)
                ]
            }

    node_keys = broadcast_if_small(
        nodes.select("key", "node"), nodes.count() * _BYTES_PER_WANTED_ROW
    )
    return (
        texts.join(node_keys, "key")
        .withColumns(compute_text_columns(compute_shingles, "shingles binary"))
        .select("node", "shingles")
    )


def _assign_families(nodes: DataFrame) -> DataFrame:
    """Assign each set a ``family``: its smallest signature token with a frequency close to the signature's median.

    With a plain MinHash, a typo could separate a copy from its original, and boilerplate could group unrelated texts.
    """
    tokens = nodes.select("node", "n_shingles", explode("signature").alias("token"))
    tokens_with_counts = skew_join(tokens, tokens.groupBy("token").count(), ["token"])
    return (
        tokens_with_counts.groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("token", "count"))).alias("tokens"))
        .withColumn(
            "median", expr("sort_array(tokens.count)[int((size(tokens) - 1) / 2)]")
        )
        .withColumn(
            "family",
            expr(
                "filter(tokens, t -> t.count BETWEEN median / 2 AND median * 2)[0].token"
            ),
        )
        .select("node", "n_shingles", "family")
    )


def _find_spanning_edges(join: _SimilarityJoin, group_sets: int) -> DataFrame:
    """Return enough edges to preserve the connected components of the similarity graph.

    In a large family, every pair of groups would be a candidate. To avoid that, each group is first compared only with
    its family's hub, which takes linear time. Each large component found this way becomes one block and is then
    compared only with sets outside it. Large families that stay disconnected, such as form letters, are partitioned by
    content, so that the groups' token unions prune most group pairs.
    """
    sets, families = join.sets, join.families
    assignments = materialize(place(families, group_sets))
    hub_assignments = assignments.where("hub IS NOT NULL")
    hub_components = None
    if not hub_assignments.isEmpty():
        hub_pairs = (
            hub_assignments.where("group != hub")
            .selectExpr("group", "hub AS other")
            .distinct()
        )
        hub_components = connected_components(
            open_groups(
                materialize_groups(sets, hub_assignments), hub_pairs, join.threshold
            )
        )
        large_components = (
            hub_components.groupBy("component").count().where(col("count") > group_sets)
        )
        regrouped = families.join(
            skew_join(hub_components, large_components, ["component"], "left_semi"),
            "node",
            "left",
        ).withColumn(
            "family",
            when(col("component").isNull(), col("family")).otherwise(
                xxhash64("component")
            ),
        )
        assignments = assign_groups_by_content(
            sets, regrouped, group_sets, divisible="component IS NULL"
        )
        assignments = assignments.withColumn("block", coalesce("component", "group"))

    groups = materialize_groups(sets, assignments)
    edges = open_groups(
        groups, find_candidate_group_pairs(groups, join.threshold), join.threshold
    )
    return edges if hub_components is None else edges.union(hub_components)


def _with_representatives(
    docs: DataFrame, shingle_words: int, threshold: float, group_sets: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper``: its component's lowest key, or null for blank text."""
    join = _SimilarityJoin(docs, shingle_words, threshold)
    edges = _find_spanning_edges(join, group_sets)
    components = connected_components(edges, edges.count())
    nodes = join.nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    representatives = nodes.groupBy("component").agg(
        min_by("key", _id_sort_key()).alias("keeper")
    )
    return skew_join(
        join.rows,
        skew_join(nodes, representatives, ["component"]).select(*_SET_KEY, "keeper"),
        _SET_KEY,
        "left",
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = SETS_PER_GROUP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle is
    ``shingle_words`` consecutive words, split on ASCII whitespace with A to Z lowercased. A shorter text has one
    shingle. A null or blank text has none and matches nothing. A very long text keeps all its shingles and gets its own
    group if necessary.

    Each row is compared by its own text, even if its id is duplicated. Rows with a null id are matched as usual but
    never supply the component id, so ``component_id`` is null if no member has an id. Other columns are ignored, and
    empty input gives an empty result. ``group_sets`` limits the group size and does not affect the result.
    """
    return _with_representatives(docs, shingle_words, threshold, group_sets).selectExpr(
        "key.doc_id", "n_shingles", "coalesce(keeper, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each component of ``near_duplicate_components``, with its columns unchanged.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily. All rows with null or blank
    text are kept.
    """
    rows = _with_representatives(docs, shingle_words, threshold, SETS_PER_GROUP).where(
        "keeper IS NOT NULL"
    )
    duplicates = materialize_and_clean_shuffle(
        rows.groupBy("key", "keeper").count().where("key != keeper OR count > 1")
    )
    unique_docs = filter_by_row_key(docs, duplicates.select("key"), "left_anti")
    tied_keys = duplicates.where("key = keeper").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = filter_by_row_key(docs, tied_keys, "left_semi").select(
        struct("*").alias("row"), row_key().alias("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unique_docs.union(
        tied_rows.withColumn("place", row_number).where("place = 1").select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = SETS_PER_GROUP,
) -> tuple[DataFrame, DataFrame]:
    """Return the matches behind ``near_duplicate_components``, between classes of documents with equal shingle sets.

    The first DataFrame lists each pair once: ``class_id``, the higher ``other_id`` and their ``similarity``. The second
    maps each ``doc_id`` to its ``class_id``, the lowest id in the class. Rows with a null id are excluded. The output
    is quadratic in the number of slightly different copies of a text; use ``near_duplicate_components`` to avoid that.
    """
    join = _SimilarityJoin(docs.where("doc_id IS NOT NULL"), shingle_words, threshold)
    groups = materialize_groups(
        join.sets, assign_groups_by_content(join.sets, join.families, group_sets)
    )
    edges = open_groups(
        groups,
        find_candidate_group_pairs(groups, join.threshold),
        join.threshold,
        every_link=True,
    )
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            join.nodes.selectExpr(
                f"node AS {endpoint}", f"key.doc_id AS {endpoint}_id"
            ),
            [endpoint],
        )
    members = skew_join(
        join.rows, join.nodes.selectExpr(*_SET_KEY, "key AS first"), _SET_KEY, "left"
    )
    return (
        edges.selectExpr(
            "least(src_id, dst_id) AS class_id",
            "greatest(src_id, dst_id) AS other_id",
            "similarity",
        ),
        members.selectExpr("key.doc_id", "coalesce(first, key).doc_id AS class_id"),
    )
