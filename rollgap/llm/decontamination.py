"""Detect benchmark contamination in training documents using spaced seeds, tolerating a few word substitutions.

A seed is the hash of the words that a mask selects from a span of text; words in the mask's gaps are ignored. The masks
are chosen so that, for any placement of the allowed substitutions in a window, at least one mask avoids them all
(Kucherov, Noé and Roytberg, 2005). Joining documents to benchmark items on seed therefore yields a candidate for
every overlap, and each candidate is then verified against its surrounding words.

A seed shared by many items, such as one from a common instruction, is a hot key: the join would pair each of those
items with every document that contains it. Hot seeds are refined, that is, replaced by seeds over the full surrounding
windows that skip only the substituted positions. Refined seeds match only true overlaps, and the items that share one
are grouped into a *family* instead of being joined individually.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    sort_array,
    struct,
)

from rollgap.llm.tasks import (
    iter_chunks,
    row_key,
    filter_by_row_key,
    materialize_and_clean_shuffle,
    compute_text_columns,
    sanitize_text,
)
from rollgap.llm.words import (
    TokenizedTexts,
    to_object_array,
    combine_hashes,
    hash_skipgrams,
)
from rollgap.operators.skew import skew_join
from rollgap.runtime import materialize, union_all

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# The Bloom filter uses one 64-bit block per benchmark seed, capped at 32 MB.
_MAX_BLOOM_BLOCKS = 1 << 22
_SEEDS_PER_BATCH = 20_000

# Seeds that occur more often than this in the benchmark are treated as hot keys and refined.
_CROWDED_SEED = 16

SeedFilter = Callable[[np.ndarray], np.ndarray]


class _SeedMask(NamedTuple):
    """The word ``offsets`` a mask selects, for windows of ``size`` words with up to ``slack`` substitutions."""

    offsets: list[int]
    size: int
    slack: int


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the masks that detect every overlap. In a mask, ``#`` must match and ``-`` is a wildcard.

    An overlap is ``window_words`` aligned words, or the whole of a shorter item, with at most ``substitutions``
    mismatches per ``window_words``. The defaults allow two mismatches in 13 words, one in 7 to 12, and none in fewer.
    An item as short as "yes" therefore overlaps every text containing that word; filter such items out of the benchmark
    to avoid this.
    """

    window_words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "##---#--###")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window_words - offsets[-1])
        ]
        for replaced in combinations(range(self.window_words), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {replaced}"
                )

    def offsets(self) -> list[list[int]]:
        """Return the positions that must match for each mask."""
        return [
            [offset for offset, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    def for_windows(self, size: int) -> list[_SeedMask]:
        """Return the masks for overlaps of ``size`` words.

        A short window is split into more segments than it allows substitutions, so at least one matches exactly.
        """
        max_substitutions = self.substitutions * size // self.window_words
        mask_offsets = (
            self.offsets()
            if size == self.window_words
            else [list(range(size // (max_substitutions + 1)))]
        )
        return [_SeedMask(offsets, size, max_substitutions) for offsets in mask_offsets]


def _normalize_word(word: str) -> str:
    normalized = unicodedata.normalize("NFKC", word).casefold()
    return (
        normalized if normalized.isalnum() else "".join(filter(str.isalnum, normalized))
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, normalizing case and character width and removing punctuation. ASCII punctuation splits words."""
    cleaned = [
        text.lower().translate(_PUNCTUATION_TO_SPACE)
        for text in to_object_array(texts.cast(pa.binary()))
    ]
    tokens = TokenizedTexts.of(pa.array(cleaned, pa.binary()).view(pa.string()))
    is_non_ascii = pc.invert(pc.string_is_ascii(tokens.vocabulary))
    normalized = pa.array(
        map(_normalize_word, to_object_array(tokens.vocabulary.filter(is_non_ascii))),
        pa.string(),
    )
    return tokens.respelled(
        pc.replace_with_mask(tokens.vocabulary, is_non_ascii, normalized)
    )


def _refine_seeds(
    base_seeds: np.ndarray, context: np.ndarray, mask: _SeedMask
) -> tuple[np.ndarray, ...]:
    """Return the hit index, refined seed, start and end for every window and substitution pattern around each hit."""
    radius = context.shape[1] // 2
    windows = [
        range(-shift, mask.size - shift)
        for shift in range(mask.size - mask.offsets[-1])
    ]
    patterns = [
        (window, gaps)
        for window in windows
        for gaps in combinations(sorted({*window} - {*mask.offsets}), mask.slack)
    ]
    match_offsets = np.array(
        [
            [offset for offset in window if offset not in gaps]
            for window, gaps in patterns
        ]
    )
    seeds = combine_hashes(
        base_seeds[:, None], np.arange(len(patterns), dtype=np.uint64)
    )
    for offsets in match_offsets.T:
        seeds = combine_hashes(seeds, context[:, radius + offsets])
    hits, pattern_ids = np.nonzero(
        context[
            :, [[radius + window[0], radius + window[-1]] for window, _ in patterns]
        ].all(axis=2)
    )
    return (
        hits,
        seeds[hits, pattern_ids],
        match_offsets[pattern_ids, 0],
        match_offsets[pattern_ids, -1] + 1,
    )


def _build_seed_table(
    rows: DataFrame,
    masks: Sequence[_SeedMask],
    reach: int,
    is_crowded: SeedFilter | None = None,
    wanted: SeedFilter | None = None,
) -> DataFrame:
    """Explode ``text`` into one row per ``seed`` and its ``position``.

    If ``wanted`` is given, only seeds that pass it are emitted; otherwise the rows are treated as benchmark items.

    ``around`` holds the word hashes of every window that could contain the seed, zero-padded outside the text, so
    verification needs no further join. Refined seeds have an ``end`` position instead, and hot seeds have neither.
    """

    def build_seed_columns(
        tokens: TokenizedTexts,
        hashes: np.ndarray,
        indices: np.ndarray,
        seeds: np.ndarray,
        mask: _SeedMask,
    ) -> Iterator[tuple]:
        row_ids = np.searchsorted(tokens.bounds, indices, "right") - 1
        is_valid = indices + mask.offsets[-1] < tokens.bounds[row_ids + 1]
        if not wanted:
            is_valid &= np.minimum(tokens.counts(), reach)[row_ids] == mask.size
        indices = indices[is_valid]
        row_ids = row_ids[is_valid]
        seeds = seeds[is_valid]
        neighbors = indices[:, None] + np.arange(-reach, reach)
        positions = indices - tokens.bounds[row_ids]
        in_bounds = (neighbors >= tokens.bounds[row_ids, None]) & (
            neighbors < tokens.bounds[row_ids + 1, None]
        )
        context = np.where(in_bounds, hashes.take(neighbors, mode="clip"), np.uint64(0))
        is_hot = is_crowded(seeds) if is_crowded else np.zeros(len(indices), bool)
        yield row_ids[~is_hot], seeds[~is_hot], positions[~is_hot], [
            row.tobytes() for row in context[~is_hot]
        ], None
        if is_hot.any():
            hits, refined_seeds, starts, ends = _refine_seeds(
                seeds[is_hot], context[is_hot], mask
            )
            selected = wanted(refined_seeds) if wanted else slice(None)
            hits = np.flatnonzero(is_hot)[hits[selected]]
            yield row_ids[hits], refined_seeds[selected], positions[hits] + starts[
                selected
            ], None, positions[hits] + ends[selected]
            if not wanted:
                yield row_ids[is_hot], seeds[is_hot], positions[is_hot], None, None

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = _tokenize_normalized(chunk["text"])
            hashes = tokens.hashes()
            for mask_id, mask in enumerate(masks):
                all_seeds = hash_skipgrams(hashes, mask.offsets) + np.uint64(mask_id)
                candidates = (
                    np.flatnonzero(wanted(all_seeds))
                    if wanted
                    else np.arange(len(all_seeds))
                )
                for indices in np.split(
                    candidates,
                    range(_SEEDS_PER_BATCH, len(candidates), _SEEDS_PER_BATCH),
                ):
                    for row_ids, seeds, positions, context, ends in build_seed_columns(
                        tokens, hashes, indices, all_seeds[indices], mask
                    ):
                        nulls = [None] * len(row_ids)
                        yield (
                            chunk.drop_columns("text")
                            .take(row_ids)
                            .append_column("seed", pa.array(seeds.view(np.int64)))
                            .append_column("position", pa.array(positions))
                            .append_column(
                                "around", pa.array(context or nulls, pa.binary())
                            )
                            .append_column(
                                "end",
                                pa.array(nulls if ends is None else ends, pa.int64()),
                            )
                        )

    passthrough_schema = rows.drop("text").schema.toDDL()
    return rows.mapInArrow(
        generate_seeds,
        f"{passthrough_schema}, seed long, position long, around binary, end long",
    )


def _build_bloom_filter(seeds_df: DataFrame) -> SeedFilter:
    """Build and broadcast a blocked Bloom filter over the ``seed`` column, and return its membership test."""
    n_blocks = min(1 << seeds_df.count().bit_length(), _MAX_BLOOM_BLOCKS)
    shifts = (46, 52, 58)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in shifts
    )
    block_bits = (
        seeds_df.groupBy(expr(f"seed & {n_blocks - 1} AS cell"))
        .agg(expr(f"bit_or({bits_expr}) AS bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.uint64)
    blocks[block_bits["cell"].to_numpy()] = (
        block_bits["bits"].to_numpy().view(np.uint64)
    )
    broadcast_blocks = seeds_df.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        seed_blocks = broadcast_blocks.value[seeds.view(np.int64) & (n_blocks - 1)]
        all_bits_set = np.uint64(1)
        for shift in shifts:
            all_bits_set = all_bits_set & (
                seed_blocks >> ((seeds >> np.uint64(shift)) & np.uint64(63))
            )
        return all_bits_set.astype(bool)

    return might_contain


def _verify_hits(hits: pa.RecordBatch, seeds: SpacedSeeds) -> pa.RecordBatch:
    """Return the hits that are part of a true overlap, with the document span from first to last matching word."""
    size = seeds.window_words
    doc_context, item_context = (
        np.frombuffer(b"".join(to_object_array(hits[name])), np.uint64).reshape(
            -1, 2 * size
        )
        for name in ("around", "item_around")
    )

    def rolling_sum(flags: np.ndarray) -> np.ndarray:
        prefix_sums = np.pad(flags.cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
        return prefix_sums[:, size:] - prefix_sums[:, :-size]

    is_aligned = (doc_context != 0) & (item_context != 0)
    is_equal = is_aligned & (doc_context == item_context)
    is_window_match = (rolling_sum(is_aligned) == size) & (
        rolling_sum(is_equal) >= size - seeds.substitutions
    )
    in_matching_window = (
        rolling_sum(np.pad(is_window_match, ((0, 0), (size - 1, size - 1)))) > 0
    )
    n_item_words = (item_context != 0).sum(axis=1)
    within_tolerance = (
        is_equal.sum(axis=1)
        >= n_item_words - seeds.substitutions * n_item_words // size
    )
    is_short_item_match = (
        (n_item_words < size)
        & (is_aligned.sum(axis=1) == n_item_words)
        & within_tolerance
    )

    is_match = is_equal & (in_matching_window | is_short_item_match[:, None])
    context_start = hits["position"].to_numpy() - size
    spans = (
        hits.select(["key", "family"])
        .append_column("start", pa.array(context_start + is_match.argmax(axis=1)))
        .append_column(
            "end", pa.array(context_start + 2 * size - is_match[:, ::-1].argmax(axis=1))
        )
    )
    return spans.filter(pa.array(is_match.any(axis=1)))


def _extract_overlap_spans(
    candidates: pa.RecordBatch, seeds: SpacedSeeds
) -> Iterator[pa.RecordBatch]:
    """Yield the overlap spans in a batch of candidates.

    Refined seeds skip verification because they already cover every word that must match.
    """
    is_refined = candidates["end"].is_valid()
    yield _verify_hits(candidates.filter(pc.invert(is_refined)), seeds)
    yield candidates.filter(is_refined).select(
        ["key", "family", "position", "end"]
    ).rename_columns({"position": "start"})


def _index_benchmark(
    items_df: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the benchmark's seed table and a function that extracts the document seeds passing its Bloom filter."""

    def compute_window_sizes(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return (
            {
                "size": np.minimum(
                    _tokenize_normalized(texts).counts(), seeds.window_words
                )
            }
            for texts in batches
        )

    window_sizes = (
        items_df.withColumns(compute_text_columns(compute_window_sizes, "size long"))
        .select("size")
        .distinct()
        .collect()
    )
    masks = [
        mask
        for (size,) in sorted(window_sizes)
        if size
        for mask in seeds.for_windows(size)
    ]
    build_table = partial(_build_seed_table, masks=masks, reach=seeds.window_words)
    item_seeds_df = materialize(build_table(items_df))
    hot_seeds_df = (
        item_seeds_df.groupBy("seed").count().filter(col("count") > _CROWDED_SEED)
    )
    if not hot_seeds_df.isEmpty():
        # Bloom filter false positives are harmless: those seeds are refined on both sides of the join.
        build_table = partial(build_table, is_crowded=_build_bloom_filter(hot_seeds_df))
        item_seeds_df = materialize(build_table(items_df))
    return item_seeds_df, partial(
        build_table, wanted=_build_bloom_filter(item_seeds_df)
    )


def _find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds joined to each matching item ``family``, and the family-to-``item_id`` mapping.

    A family is identified by a hash of its item IDs. For unrefined seeds, each item forms its own family.
    """
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text()
    ).distinct()
    item_seeds_df, extract_doc_seeds = _index_benchmark(items_df, seeds)
    unrefined_df = item_seeds_df.filter("around IS NOT NULL").selectExpr(
        "seed", "xxhash64(item_id) AS family", "around AS item_around"
    )
    refined_df = (
        item_seeds_df.filter("end IS NOT NULL").select("seed", "item_id").distinct()
    )
    families_df = refined_df.groupBy("seed").agg(
        expr("bit_xor(xxhash64(item_id)) AS family")
    )
    members_df = skew_join(refined_df, families_df, ["seed"]).select(
        "family", "item_id"
    )
    doc_seeds_df = extract_doc_seeds(
        docs.select(row_key().alias("key"), sanitize_text())
    )
    candidates_df = skew_join(
        doc_seeds_df, union_all([unrefined_df, families_df]), ["seed"]
    )
    return (
        candidates_df,
        members_df.union(
            items_df.selectExpr("xxhash64(item_id)", "item_id")
        ).distinct(),
    )


def _find_family_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the overlap ``start`` and ``end`` per document ``key`` and ``family``, and the family-to-item mapping."""
    candidates_df, members_df = _find_seed_matches(docs, benchmark, seeds)
    spans_df = candidates_df.mapInArrow(
        lambda batches: (
            spans for batch in batches for spans in _extract_overlap_spans(batch, seeds)
        ),
        candidates_df.select("key").schema.toDDL()
        + ", family long, start long, end long",
    )
    return (
        spans_df.groupBy("key", "family").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        ),
        members_df,
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and benchmark item (``item_id``, ``text``); see ``SpacedSeeds``.

    ``start`` and ``end`` (exclusive) are word positions in the document, spanning its first to last overlap with the
    item. Matching ignores case, character width and punctuation. Each text is processed by a single task, however long
    it is. Null and empty texts never match, null IDs are preserved, duplicate rows count once, other columns are
    ignored, and empty input produces an empty result.
    """
    overlaps_df, members_df = _find_family_overlaps(docs, benchmark, seeds)
    grouped = skew_join(overlaps_df, members_df, ["family"]).groupBy("key", "item_id")
    spans_df = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans_df.select("key.doc_id", "item_id", "start", "end")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of overlapping items, ``n_items``.

    Each row is evaluated on its own text using the rules of ``find_benchmark_overlaps``, even if its ID is null or
    duplicated.
    """
    overlaps_df, members_df = _find_family_overlaps(docs, benchmark, seeds)
    doc_families_df = materialize(
        overlaps_df.groupBy("key").agg(
            sort_array(collect_list("family")).alias("families")
        )
    )
    # Count items once per distinct set of families rather than once per document.
    family_sets_df = (
        doc_families_df.select("families")
        .distinct()
        .selectExpr("xxhash64(families) AS mix", "explode(families) AS family")
    )
    set_counts_df = (
        skew_join(family_sets_df, members_df, ["family"])
        .groupBy("mix")
        .agg(count_distinct(struct("item_id")))
    )
    doc_counts_df = skew_join(
        doc_families_df.selectExpr("key", "xxhash64(families) AS mix"),
        set_counts_df.toDF("mix", "count"),
        ["mix"],
    )
    return skew_join(
        docs.select(row_key().alias("key")), doc_counts_df, ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "count IS NOT NULL AS contaminated",
        "coalesce(count, 0) AS n_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    overlaps_df, _ = _find_family_overlaps(docs, benchmark, seeds)
    return filter_by_row_key(
        docs,
        materialize_and_clean_shuffle(overlaps_df.select("key").distinct()),
        "left_anti",
    )
