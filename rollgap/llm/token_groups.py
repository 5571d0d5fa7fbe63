"""A token-group matrix (Li, Yu and Koudas, 2021): an index from tokens to the groups of similar sets that contain them.

The matrix is a table with one row per token in each group's union. Queries are compared with unions instead of
individual sets, and a group's sets are checked only for queries whose overlap with its union could meet the threshold.
The grouping affects performance, never the result.

Sets are rows of ``node``, ``n_shingles``, ``shingles`` and ``family``, a key that similar sets are likely to share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    length,
    log2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from rollgap.llm.shingles import ShingleGroup
from rollgap.llm.tasks import materialize_and_clean_shuffle
from rollgap.operators.components import label_local_components
from rollgap.operators.skew import skew_join
from rollgap.runtime import broadcast_if_small, materialize

SETS_PER_GROUP = 256
_SHINGLES_PER_GROUP = 250_000
_BYTES_PER_LISTED_ROW = 80

# If a group's sets take at least this many times the bytes of their union, the union is shuffled first as a prefilter.
_UNION_SAVING = 4


def place(sets: DataFrame, sets_per_group: int) -> DataFrame:
    """Assign each set a ``group``: its family, or a hash partition of it if it has too many sets or tokens for a task.

    ``hub`` is the group with the lowest node of such an oversized family, and is null for other families. A ``block``
    identifies groups that are known to be connected; initially, each group is its own block.
    """
    load = greatest(
        count("*") / sets_per_group,
        least(F.sum("n_shingles") / _SHINGLES_PER_GROUP, count("*")),
    )
    families = sets.groupBy("family").agg(
        ceil(load).alias("n_parts"), F.min("node").alias("first")
    )

    def group_id(node_column: str) -> Column:
        return xxhash64("family", pmod(xxhash64(node_column), col("n_parts")))

    hub = when(col("n_parts") > 1, group_id("first"))
    columns = {"group": group_id("node"), "block": group_id("node"), "hub": hub}
    return (
        skew_join(sets, families, ["family"])
        .withColumns(columns)
        .drop("n_parts", "first")
    )


def _compute_group_unions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [
            ShingleGroup.of(
                {
                    row["node"]: np.frombuffer(row["shingles"], "<i8")
                    for row in members.as_py()
                }
            )
            for members in batch["members"]
        ]
        tokens = pa.array([group.tokens for group in groups], pa.list_(pa.int64()))
        sets = pa.array([group.to_bytes() for group in groups], pa.binary())
        min_sizes = pa.array([group.sizes.min() for group in groups], pa.int64())
        yield pa.record_batch(
            {
                "group": batch["group"],
                "block": batch["block"],
                "tokens": tokens,
                "smallest": min_sizes,
                "sets": sets,
            }
        )


def materialize_groups(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Materialize one row per ``group`` in the already materialized ``assignments``.

    Each row has the group's ``block``, its serialized ``sets``, their union ``tokens`` and the ``smallest`` set size.
    """
    lookup = broadcast_if_small(
        assignments.select("node", "group", "block"),
        assignments.count() * _BYTES_PER_LISTED_ROW,
    )
    members = collect_set(struct("node", "shingles")).alias("members")
    grouped = sets.join(lookup, "node").groupBy("group", "block").agg(members)
    schema = "group long, block long, tokens array<long>, smallest long, sets binary"
    return materialize_and_clean_shuffle(
        grouped.mapInArrow(_compute_group_unions, schema)
    )


def _assign_branches(sets: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each ``node`` in the ``oversized`` families a ``branch``: one bit per divider learned from its hub."""

    def learn_dividers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dividers = [
                ShingleGroup.from_bytes(row["sets"]).dividers(row["depth"])
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "hub": batch["hub"],
                    "dividers": pa.array(dividers, pa.list_(pa.list_(pa.int64()))),
                }
            )

    def compute_branch(row: dict) -> int:
        shingles = set(np.frombuffer(row["shingles"], "<i8").tolist())
        return sum(
            shingles.isdisjoint(tokens) << bit
            for bit, tokens in enumerate(row["dividers"])
        )

    def apply_dividers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branches = pa.array(map(compute_branch, batch.to_pylist()), pa.int64())
            yield pa.record_batch({"node": batch["node"], "branch": branches})

    depths = oversized.groupBy("hub").agg(
        ceil(log2(count_distinct("group"))).alias("depth")
    )
    hubs = (
        materialize_groups(sets, oversized.filter("group = hub"))
        .selectExpr("group AS hub", "sets")
        .join(depths, "hub")
    )
    dividers = hubs.mapInArrow(learn_dividers, "hub long, dividers array<array<long>>")
    lookup = broadcast_if_small(
        oversized.select("node", "hub"), oversized.count() * _BYTES_PER_LISTED_ROW
    )
    members = skew_join(sets.join(lookup, "node"), dividers, ["hub"])
    return materialize_and_clean_shuffle(
        members.mapInArrow(apply_dividers, "node long, branch long")
    )


def assign_groups_by_content(
    sets: DataFrame, families: DataFrame, sets_per_group: int, divisible: str = "true"
) -> DataFrame:
    """Like ``place``, but materialized, and the ``divisible`` sets of an oversized family are first split by token.

    Hash partitions of a family all have nearly the same union, so nothing can be pruned. Token-based partitions have
    different unions, and the more of them there are, the smaller the fraction of their pairs that can contain a link.
    """
    assignments = materialize(place(families, sets_per_group))
    oversized = assignments.filter("hub IS NOT NULL").filter(divisible)
    if oversized.isEmpty():
        return assignments
    branched = families.join(_assign_branches(sets, oversized), "node", "left")
    return materialize(
        place(
            branched.withColumn("family", xxhash64("family", "branch")).drop("branch"),
            sets_per_group,
        )
    )


def _probe_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of groups from different blocks in which one contains a probe token of the other."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [
                ShingleGroup.from_bytes(sets.as_py()).probes(
                    *map(np.asarray, shared_tokens.values.flatten()), threshold
                )
                for sets, shared_tokens in zip(batch["sets"], batch["shared"])
            ]
            yield batch.select(["group", "block"]).append_column(
                "tokens", pa.array(probes, pa.list_(pa.int64()))
            )

    matrix = groups.select("group", "block", explode("tokens").alias("token"))
    cross_block_counts = (
        matrix.groupBy("token")
        .agg(
            count("*").alias("n_groups"),
            (F.min("block") < F.max("block")).alias("crosses"),
        )
        .filter("crosses")
    )
    shared_tokens = materialize_and_clean_shuffle(
        skew_join(matrix, cross_block_counts.select("token", "n_groups"), ["token"])
    )
    probes = (
        shared_tokens.groupBy("group", "block")
        .agg(collect_list(struct("token", "n_groups")).alias("shared"))
        .join(groups.select("group", "sets"), "group")
        .mapInArrow(select_probes, "group long, block long, tokens array<long>")
        .select("group", "block", explode("tokens").alias("token"))
    )
    postings = shared_tokens.selectExpr(
        "token", "block AS other_block", "group AS other"
    )
    block_matches = skew_join(
        probes, postings.select("token", "other_block").distinct(), ["token"]
    )
    pairs = skew_join(
        block_matches.filter("block != other_block"), postings, ["token", "other_block"]
    )
    return pairs.selectExpr(
        "least(group, other) AS group", "greatest(group, other) AS other"
    ).distinct()


def _filter_by_union_overlap(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs in which a set of ``group`` overlaps enough with the union of ``other`` (of size ``n_tokens``).

    Only a union is shuffled for each pair. The unions sent to a group are bundled into rows of bounded size.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_lists = []
            for sets, unions in zip(batch["sets"], batch["unions"]):
                group = ShingleGroup.from_bytes(sets.as_py())
                candidates = []
                for other, tokens, min_size in zip(*unions.values.flatten()):
                    if group.may_link(
                        tokens.values.to_numpy(), min_size.as_py(), threshold
                    ).any():
                        candidates.append(other.as_py())
                candidate_lists.append(candidates)
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "others": pa.array(candidate_lists, pa.list_(pa.int64())),
                }
            )

    bundle_counts = pairs.groupBy("group").agg(
        ceil(F.sum("n_tokens") / _SHINGLES_PER_GROUP).alias("n_bundles")
    )
    unions = groups.selectExpr("group AS other", "tokens", "smallest")
    bundles = (
        skew_join(skew_join(pairs, bundle_counts, ["group"]), unions, ["other"])
        .groupBy("group", pmod("other", "n_bundles").alias("bundle"))
        .agg(collect_list(struct(*unions.columns)).alias("unions"))
    )
    joined = skew_join(bundles, groups.select("group", "sets"), ["group"])
    return joined.mapInArrow(
        filter_candidates, "group long, others array<long>"
    ).select("group", explode("others").alias("other"))


def find_candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (``group``, ``other``) pairs for which the matrix cannot rule out a link.

    Groups in the same block are never paired, so a block can have any number of groups with the same tokens.
    When both unions are much smaller than their sets, the overlap bound is checked here, before sets are shuffled for
    comparison. That would save nothing for the other pairs, so their bound is checked during ``open_groups``.
    """
    dense_groups = groups.filter(
        length("sets") >= _UNION_SAVING * 8 * size("tokens").cast("long")
    )
    sizes = materialize(dense_groups.select("group", size("tokens").alias("n_own")))
    pairs = _probe_candidate_pairs(groups, threshold)
    if sizes.isEmpty():
        return pairs
    pairs = skew_join(
        skew_join(pairs, sizes, ["group"], "left"),
        sizes.toDF("other", "n_tokens"),
        ["other"],
        "left",
    )
    pairs = materialize_and_clean_shuffle(pairs)
    both_dense = expr("n_own IS NOT NULL AND n_tokens IS NOT NULL")
    filtered_pairs = materialize_and_clean_shuffle(
        _filter_by_union_overlap(dense_groups, pairs.filter(both_dense), threshold)
    )
    return pairs.filter(~both_dense).select("group", "other").union(filtered_pairs)


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return links that form the same connected components as the input, with fewer links than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[label_local_components(len(nodes), *np.split(endpoints, 2))]
    return roots[roots != nodes], nodes[roots != nodes]


def open_groups(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction, every_link: bool = False
) -> DataFrame:
    """Compare sets within each group and across the given group pairs, and return the links (``src``, ``dst``).

    With ``every_link``, return all links with their ``similarity``. Otherwise, return only enough links to preserve
    the connected components.
    """

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, members in zip(batch["queries"], batch["sets"]):
                group = ShingleGroup.from_bytes(members.as_py())
                if queries.is_valid:
                    links = ShingleGroup.from_bytes(queries.as_py()).links(
                        group, threshold
                    )
                else:
                    symmetric_links = group.links(group, threshold)
                    links = [
                        column[symmetric_links[0] < symmetric_links[1]]
                        for column in symmetric_links
                    ]
                if len(links[0]):
                    columns = links if every_link else _spanning_forest(*links[:2])
                    yield pa.record_batch(
                        dict(zip(["src", "dst", "similarity"], columns))
                    )

    # Send the smaller group of each pair to the larger, which is shuffled only once however many pairs it is in.
    sizes = groups.select("group", struct(length("sets"), "group").alias("rank"))
    ranked = skew_join(
        skew_join(pairs, sizes, ["group"]), sizes.toDF("other", "other_rank"), ["other"]
    )
    ordered_pairs = materialize_and_clean_shuffle(
        ranked.selectExpr(
            "least(rank, other_rank).group AS guest",
            "greatest(rank, other_rank).group AS group",
        )
    )
    paired_ids = ordered_pairs.select("group").union(ordered_pairs.select("guest"))
    paired_groups = groups.join(
        broadcast_if_small(paired_ids, paired_ids.count() * _BYTES_PER_LISTED_ROW),
        "group",
        "left_semi",
    )
    query_groups = skew_join(
        ordered_pairs,
        paired_groups.selectExpr("group AS guest", "sets AS queries"),
        ["guest"],
    )
    cross_group = skew_join(
        query_groups, paired_groups.select("group", "sets"), ["group"]
    ).select("queries", "sets")
    within_group = groups.selectExpr("binary(NULL) AS queries", "sets")
    schema = (
        "src long, dst long, similarity double" if every_link else "src long, dst long"
    )
    return materialize_and_clean_shuffle(
        cross_group.union(within_group).mapInArrow(compare_groups, schema)
    )
