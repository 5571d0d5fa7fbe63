"""Top-k similarity search in large blocks, using a deletion-neighbourhood index instead of all-pairs comparison.

The characters matched by the similarity form a common subsequence. A text and a candidate with ``i`` and ``j``
unmatched characters therefore become equal after that many deletions from each (Bocek, Hunt and Stiller, 2007), and an
equi-join on these variants finds them. Each iteration adds one deletion. The best scores so far set a threshold: only
the ``i`` and ``j`` that can reach it are probed, and a text is resolved once no greater depth can reach it.

The number of variants grows with depth, so a text is probed only while that is cheaper than comparing it with the
whole block. Larger blocks allow deeper searches. Unresolved texts are returned to the caller, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from rollgap.functions.similarity import similarity
from rollgap.operators.ordering import top_per_key
from rollgap.operators.skew import skew_join
from rollgap.runtime import materialize, get_parallelism, union_all

# One index entry costs about as much as computing a similarity bound for this many pairs.
PAIRS_PER_ENTRY = 20

# A variant shared by more candidates than this is not selective. Texts that match one are left unresolved.
_MOST_SHARERS = 128


def _similarity_upper_bound(text_deletions: str, candidate_deletions: str) -> str:
    """Return SQL for the similarity of ``text`` and a candidate, given the number of unmatched characters in each."""
    return f"coalesce(try_divide(2 * (length(text) - {text_deletions}), 2 * length(text) - {text_deletions} + {candidate_deletions}), 1)"


def _strip_common_affixes(rows: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Add ``n_candidates`` and ``middle``, the string without the prefix and suffix common to its whole block."""

    def common_prefix_length(expr: str) -> str:
        prefix_matches = f"n -> left(min({expr}), n) = left(max({expr}), n)"
        return f"size(filter(sequence(0, min(length(key))), {prefix_matches})) - 1"

    keyed = rows.withColumn("key", coalesce("text", "candidate"))
    block_stats = keyed.groupBy(*block_cols).agg(
        F.count("candidate").alias("n_candidates"),
        F.expr(f"{common_prefix_length('key')} AS head"),
        F.expr(
            f"least({common_prefix_length('reverse(key)')}, min(length(key)) - ({common_prefix_length('key')})) AS tail"
        ),
    )
    middle = "substr(key, head + 1, length(key) - head - tail) AS middle"
    return skew_join(keyed, block_stats, block_cols).selectExpr(
        *rows.columns, "n_candidates", middle
    )


def _explode_deletion_variants(
    rows: DataFrame, depth: int, predicate: str = "true"
) -> DataFrame:
    """Emit a hashed ``variant`` per way to delete up to ``depth`` characters of ``middle``, pruned by ``predicate``."""
    rows = rows.repartition(get_parallelism(rows.sparkSession), "middle").withColumns(
        {"at": lit(0), "deleted": lit(0)}
    )
    for _ in range(depth):
        # Positions are 1-based and non-decreasing, so each combination is generated once. 0 means no deletion.
        positions = explode(
            F.expr("if(at > length(middle), NULL, sequence(at, length(middle)))")
        )
        updates = {
            "middle": "if(at = 0, middle, overlay(middle, '', at, 1))",
            "deleted": "deleted + int(at > 0)",
        }
        rows = rows.withColumn("at", positions).withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )
        rows = rows.filter(predicate)
    return rows.withColumn("variant", xxhash64("middle"))


def _probe_index(
    texts: DataFrame,
    candidates: DataFrame,
    block_cols: Sequence[str],
    depth: int,
    top_k: int,
) -> DataFrame:
    """Return, per text, the ``top_k`` matches at this depth that can reach the ``needed`` score, as ``met``.

    ``overflowed`` flags texts that matched a variant shared by too many candidates.
    """
    max_lengths = texts.groupBy(*block_cols).agg(
        F.expr(f"max(length(middle)) + {depth} AS longest")
    )
    index_keys = [*block_cols, "variant", "theirs"]
    text_keys = [*block_cols, "text"]
    entries = _explode_deletion_variants(
        skew_join(candidates, max_lengths, block_cols).filter(
            "length(middle) <= longest"
        ),
        depth,
    )
    index = entries.selectExpr(*block_cols, "variant", "deleted AS theirs", "candidate")
    probes = (
        _explode_deletion_variants(
            texts, depth, f"{_similarity_upper_bound('deleted', '0')} >= needed"
        )
        .withColumn(
            "theirs",
            explode(
                F.expr(
                    f"sequence(if(deleted = {depth} OR {depth} = 1, 0, {depth}), {depth})"
                )
            ),
        )
        .filter(f"{_similarity_upper_bound('deleted', 'theirs')} >= needed")
    )
    matches = probes.join(
        top_per_key(index, index_keys, ["candidate"], _MOST_SHARERS + 1), index_keys
    )
    pairs = matches.groupBy(*text_keys, "candidate").agg(
        F.expr(f"max(place) > {_MOST_SHARERS} AS overflowed")
    )
    scored = pairs.withColumn("rank_score", similarity("candidate", "text"))
    top_matches = top_per_key(
        scored,
        text_keys,
        [desc(name) for name in ("overflowed", "rank_score", "candidate")],
        top_k,
    )
    return top_matches.groupBy(*text_keys).agg(
        collect_list(struct("rank_score", "candidate")).alias("met"),
        bool_or("overflowed").alias("overflowed"),
    )


def search_index(
    rows: DataFrame,
    block_cols: Sequence[str],
    cutoff: float,
    top_k: int,
    pairs_per_entry: float = PAIRS_PER_ENTRY,
) -> tuple[DataFrame, DataFrame]:
    """Search rows that have either a ``text`` or a ``candidate``, and return the matched pairs and remaining rows.

    The pairs are each resolved text's ``top_k`` matches with a ``rank_score`` of at least ``cutoff``, with ties broken
    by candidate. They include the block's ``n_candidates``. The remaining rows are unresolved texts and all candidates.
    """
    stripped = materialize(_strip_common_affixes(rows, block_cols))
    text_keys = [*block_cols, "text"]
    candidates = stripped.filter("candidate IS NOT NULL")
    empty_matches = F.expr(
        "cast(array() AS array<struct<rank_score: double, candidate: string>>)"
    )
    pending = stripped.filter("text IS NOT NULL").select(
        *text_keys, "n_candidates", "middle", empty_matches.alias("best")
    )
    threshold = f"coalesce(get(best, {top_k - 1}).rank_score, {cutoff}D)"
    resolved = [pending.limit(0)]
    remaining = [candidates]

    for depth in count(1):
        n_variants = (
            " * ".join(f"double(length(middle) + {n + 1})" for n in range(depth))
            + f" / {factorial(depth)}D"
        )
        should_probe = F.expr(
            f"{n_variants} * {pairs_per_entry}D <= least(count, n_candidates)"
        )
        with_counts = skew_join(
            pending, pending.groupBy(*block_cols).count(), block_cols
        )
        to_probe = with_counts.filter(should_probe).selectExpr(
            *pending.columns, f"{threshold} AS needed"
        )
        remaining.append(with_counts.filter(~should_probe))
        if to_probe.isEmpty():
            break

        valid_matches = f"filter(array_union(best, coalesce(met, array())), pair -> pair.rank_score >= {cutoff}D)"
        probed = to_probe.join(
            _probe_index(to_probe, candidates, block_cols, depth, top_k),
            text_keys,
            "left",
        )
        probed = materialize(
            probed.withColumn(
                "best", F.expr(f"slice(sort_array({valid_matches}, false), 1, {top_k})")
            )
        )
        fully_probed = probed.filter("overflowed IS NOT TRUE").select(pending.columns)
        is_resolved = F.expr(
            f"{threshold} > {_similarity_upper_bound('0', str(depth + 1))}"
        )
        remaining.append(probed.filter("overflowed"))
        resolved.append(fully_probed.filter(is_resolved))
        pending = fully_probed.filter(~is_resolved)

    pairs = union_all(resolved).select(*text_keys, "n_candidates", inline("best"))
    return pairs, materialize(union_all(remaining).select(rows.columns))
