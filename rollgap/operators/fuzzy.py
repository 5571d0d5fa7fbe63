"""Blocked similarity joins between two tables of strings.

A block's cross product is never materialized as rows. Skewed blocks are searched through an index, and whatever remains
unresolved is salted into buckets of bounded size, which are distributed across tasks. Within a bucket, a cheap upper
bound on similarity selects the few pairs that need an exact score. Pruning never discards a possible best match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from rollgap.functions.similarity import (
    to_string_array,
    character_signatures,
    may_reach_cutoff,
    ratio_ceilings,
    ratios,
    similarity,
)
from rollgap.operators.deletion_index import PAIRS_PER_ENTRY, search_index
from rollgap.operators.skew import skew_join, split_skewed_keys
from rollgap.runtime import get_parallelism, union_all

BUCKET_SIZE = 1500

_MIN_PAIRS_TO_PRUNE = 200
_BOUND_CHECKS_PER_SCORE = 100
_SCORED_PAIRS_TYPE = (
    "array<struct<text:string,candidate:string,rank_score:double,score:double>>"
)


def _salt_skewed_blocks(
    skewed: DataFrame, block: Sequence[str], size: int
) -> DataFrame:
    """Salt each side of a block into groups of about ``size`` rows, replicated for every salt of the other side."""

    def explode_salts(side: str) -> Column:
        n_salts = ceil(col(f"n_{side}s") / size)
        own_salt = array(pmod(xxhash64(side), n_salts))
        all_salts = sequence(lit(0), n_salts - 1)
        return explode(when(col(side).isNotNull(), own_salt).otherwise(all_salts))

    block_sizes = skewed.groupBy(*block).agg(
        count("text").alias("n_texts"), count("candidate").alias("n_candidates")
    )
    with_sizes = skew_join(
        skewed, block_sizes.filter("n_texts > 0 AND n_candidates > 0"), block
    )
    return with_sizes.withColumn("text_share", explode_salts("text")).withColumn(
        "candidate_share", explode_salts("candidate")
    )


def _build_buckets(
    non_skewed: DataFrame, skewed: DataFrame | None, block: Sequence[str], size: int
) -> DataFrame:
    """Build buckets of up to about ``size`` texts and candidates. Each pair in a block is in exactly one bucket."""
    bucket_cols = ["text_share", "candidate_share", "n_candidates"]
    df = non_skewed.withColumns(dict.fromkeys(bucket_cols, lit(None).cast("long")))
    if skewed is not None:
        df = union_all([df, _salt_skewed_blocks(skewed, block, size)])
    return (
        df.repartition(get_parallelism(df.sparkSession), *block, *bucket_cols)
        .groupBy(*block, *bucket_cols)
        .agg(
            collect_list("text").alias("texts"),
            sort_array(collect_list("candidate")).alias("candidates"),
        )
        .filter("size(texts) > 0 AND size(candidates) > 0")
        .withColumn("n_candidates", coalesce("n_candidates", F.size("candidates")))
    )


def _filter_pairs_by_upper_bound(
    texts: np.ndarray, candidates: np.ndarray, cutoff: float, top_k: int | None
) -> np.ndarray:
    """Return the index pairs in a bucket whose upper bound reaches the minimum required score.

    That is ``cutoff`` or, if higher, the lowest exact score among the text's ``top_k`` candidates by upper bound.
    """
    upper_bounds = ratio_ceilings(texts, candidates)
    min_score = cutoff
    if top_k and top_k < len(candidates):
        top_idx = (
            np.argpartition(upper_bounds, -top_k)[:, -top_k:]
            if top_k > 1
            else upper_bounds.argmax(axis=1)
        )
        scores = ratios(candidates[top_idx.ravel()], texts.repeat(top_k)).reshape(
            -1, top_k
        )
        min_score = np.maximum(scores.min(axis=1, keepdims=True), cutoff)
    return np.argwhere(upper_bounds >= min_score)


def _prune_pairs(
    pair_mask: np.ndarray,
    texts: np.ndarray,
    candidates: np.ndarray,
    cutoff: float,
    top_k: int | None,
) -> np.ndarray:
    """Return the index pairs to score, pruning by upper bound if that is cheaper than scoring all of ``pair_mask``."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    if np.count_nonzero(pair_mask) <= _MIN_PAIRS_TO_PRUNE + (
        0 if top_k else len(rows) * len(columns) // _BOUND_CHECKS_PER_SCORE
    ):
        return np.argwhere(pair_mask)
    row_idx, column_idx = _filter_pairs_by_upper_bound(
        texts[rows], candidates[columns], cutoff, top_k
    ).T
    return np.column_stack([rows[row_idx], columns[column_idx]])


def _index_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)


def _score_buckets(
    left: pa.ListArray, right: pa.ListArray, cutoff: float, top_k: int | None
) -> pa.ListArray:
    """Return each bucket's similar pairs, scored in one batch. Candidates are sorted, so their indices break ties."""
    texts = to_string_array(left.flatten())
    candidates = to_string_array(right.flatten())
    sizes = np.column_stack([left.value_lengths(), right.value_lengths()]).astype(int)
    offsets = np.cumsum(sizes, axis=0) - sizes
    n_pairs = sizes.prod(axis=1)

    small_bucket_idx = np.repeat(
        np.arange(len(sizes)), np.where(n_pairs <= _MIN_PAIRS_TO_PRUNE, n_pairs, 0)
    )
    small_pairs = offsets[small_bucket_idx] + np.column_stack(
        divmod(_index_within_groups(small_bucket_idx), sizes[small_bucket_idx, 1])
    )
    text_sigs = character_signatures(texts)
    candidate_sigs = character_signatures(candidates)
    pairs = [
        small_pairs[
            may_reach_cutoff(
                text_sigs.take(small_pairs[:, 0]),
                candidate_sigs.take(small_pairs[:, 1]),
                cutoff,
            )
        ]
    ]
    for bucket in np.flatnonzero(n_pairs > _MIN_PAIRS_TO_PRUNE):
        rows, columns = map(slice, offsets[bucket], offsets[bucket] + sizes[bucket])
        pair_mask = may_reach_cutoff(
            text_sigs[rows, None], candidate_sigs[columns], cutoff
        )
        pairs.append(
            offsets[bucket]
            + _prune_pairs(pair_mask, texts[rows], candidates[columns], cutoff, top_k)
        )
    text_idx, candidate_idx = np.concatenate(pairs).T

    rank_scores = ratios(candidates[candidate_idx], texts[text_idx])
    ranked = np.lexsort([-candidate_idx, -rank_scores, text_idx])
    selected = ranked[
        (rank_scores[ranked] >= cutoff)
        & (_index_within_groups(text_idx[ranked]) < (top_k or np.inf))
    ]
    matches = texts[text_idx[selected]], candidates[candidate_idx[selected]]
    columns = [
        *(pa.array(side, pa.string()) for side in matches),
        rank_scores[selected],
        ratios(*matches),
    ]
    scored = pa.record_batch(
        columns, ["text", "candidate", "rank_score", "score"]
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        text_idx[selected].searchsorted([*offsets[:, 0], len(texts)]), scored
    )


def find_similar_pairs(
    texts: DataFrame,
    candidates: DataFrame,
    block: Sequence[str],
    cutoff: float,
    top_k: int | None = None,
    bundle_size: int = BUCKET_SIZE,
    pairs_per_entry: float = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Pair distinct ``text`` values with similar distinct ``candidate`` values in the same block.

    The result has the blocking key, ``text``, ``candidate``, ``rank_score`` (the ratio from candidate to text, at least
    ``cutoff``), ``score`` (the reverse ratio) and the block's ``n_candidates``. With ``top_k``, pairs that cannot be
    among a text's ``top_k`` best by (rank score, candidate) may be omitted; the caller must apply the final ranking.
    """

    @arrow_udf(_SCORED_PAIRS_TYPE)
    def score_buckets_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return _score_buckets(left, right, cutoff, top_k)

    combined = union_all(
        [texts.select(*block, "text"), candidates.select(*block, "candidate")]
    )
    non_skewed, skewed = split_skewed_keys(combined, block, bundle_size)
    index_results = []
    if skewed is not None and top_k:
        index_matches, skewed = search_index(
            skewed, block, cutoff, top_k, pairs_per_entry
        )
        index_results = [
            index_matches.withColumn("score", similarity("text", "candidate"))
        ]
    buckets = _build_buckets(non_skewed, skewed, block, bundle_size)
    return union_all(
        [
            buckets.select(
                *block, "n_candidates", inline(score_buckets_udf("texts", "candidates"))
            ),
            *index_results,
        ]
    )
