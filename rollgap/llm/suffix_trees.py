"""Sparse word-level suffix trees: suffix selection, partitioning of suffixes across trees, and repeat detection.

Every window of words has an *anchor*: the start of its minimizer, the 3-gram with the lowest hash (Roberts et al.,
2004). Identical windows have their anchors at the same offset, so the suffixes that start at anchors, about one in six,
cover every repeated window. Each suffix is truncated at the end of its last window and includes the few words of its
first window that precede the anchor. A tree needs no other document text, so tasks never have to look up the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rollgap.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    combine_hashes,
    numbered,
    hash_skipgrams,
    find_sorted_indices,
    concat_ranges,
)

ANCHOR_WORDS = 3


@dataclass(frozen=True)
class Windows:
    """All sliding windows of ``size`` words in a batch of texts; ``roots`` holds the hashes of their anchor n-grams."""

    words: TokenizedTexts
    size: int
    hashes: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Windows:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        starts = words.window_starts(size)
        ngram_hashes = hash_skipgrams(hashes, range(ANCHOR_WORDS))
        anchors = starts
        if len(starts):
            anchors = (
                starts
                + sliding_window_view(ngram_hashes, size - ANCHOR_WORDS + 1).argmin(
                    axis=1
                )[starts]
            )
        return cls(words, size, hashes, starts, anchors, ngram_hashes[anchors])

    def _lengthened(
        self, prefixes: np.ndarray, indices: np.ndarray, length: int
    ) -> np.ndarray:
        """Extend each prefix hash by one word. Prefixes run from the anchor to the window's end, then wrap around."""
        starts = self.starts[indices]
        anchors = self.anchors[indices]
        positions = starts + (anchors - starts + length) % self.size
        return combine_hashes(
            prefixes, self.hashes[positions] + (positions - anchors).astype(np.uint64)
        )

    def prefixes(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of the selected windows, from the shortest prefix to the full window."""
        yield (prefixes := self.roots[indices])
        for length in range(ANCHOR_WORDS, self.size):
            yield (prefixes := self._lengthened(prefixes, indices, length))

    def shortest_prefixes(
        self, hot_prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's shortest prefix not in the sorted ``hot_prefixes``, and the windows that have none."""
        prefixes = self.roots.copy()
        pending = np.flatnonzero(find_sorted_indices(hot_prefixes, prefixes) >= 0)
        for length in range(ANCHOR_WORDS, self.size):
            prefixes[pending] = self._lengthened(prefixes[pending], pending, length)
            pending = pending[find_sorted_indices(hot_prefixes, prefixes[pending]) >= 0]
        return prefixes, pending

    def stretches(
        self, indices: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent selected windows with equal ``group_keys``; return each span's first window and word count."""
        is_span_start = np.diff(self.starts[indices], prepend=-2) != 1
        for values in group_keys:
            is_span_start[1:] |= values[indices[1:]] != values[indices[:-1]]
        return (
            indices[is_span_start],
            np.diff(np.flatnonzero(is_span_start), append=len(indices)) + self.size - 1,
        )

    def text(self, first_windows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of each span, given its first window and word count."""
        return self.words.joined(
            concat_ranges(self.starts[first_windows], lengths),
            lengths_to_offsets(lengths),
        )


def _levels(
    roots: np.ndarray,
    words: TokenizedTexts,
    starts: np.ndarray,
    step: int,
    reach: np.ndarray,
    depth: int,
) -> list:
    """Build a tree top-down, one word per level. Level ``d`` holds each leaf's internal node at depth ``d``, or -1.

    A leaf is pruned as soon as no other leaf shares its edge, so a text without repeats finishes in a level or two.
    """
    levels = [roots]
    active = np.flatnonzero(roots >= 0)
    for level in range(depth):
        active = active[reach[active] > level]
        edges = (
            levels[-1][active].astype(np.int64) * len(words.vocabulary)
            + words.codes[starts[active] + step * level]
        )
        nodes, _ = numbered(edges)
        is_internal = np.bincount(nodes)[nodes] > 1
        active = active[is_internal]
        levels.append(np.full(len(roots), -1, np.int32))
        levels[-1][active] = nodes[is_internal]
    return levels


def find_cross_document_repeats(
    suffixes: TokenizedTexts, n_before: np.ndarray, doc_ids: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Find the suffixes that repeat at least ``size`` words from a document with a lower id.

    Returns their indices and the start and end offsets of the repeat within each.

    The leaves below a node at depth ``d`` share ``d`` words. They share a full window if they also share the
    ``size - d`` words before the anchor, which is checked with a second tree built backwards. All such windows of a
    leaf contain its anchor, so they merge into one repeat that is maximal within the leaf.
    """
    anchors = suffixes.bounds[:-1] + n_before
    max_before = size - ANCHOR_WORDS
    forward = _levels(
        np.zeros(len(doc_ids), np.int32),
        suffixes,
        anchors,
        1,
        suffixes.counts() - n_before,
        size,
    )
    backward = _levels(
        forward[ANCHOR_WORDS], suffixes, anchors - 1, -1, n_before, max_before
    )

    starts, ends = np.zeros((2, len(doc_ids)), np.int32)
    for context_length in range(max_before + 1):
        nodes = forward[size - context_length]
        contexts = backward[context_length]
        leaves = np.flatnonzero((nodes >= 0) & (contexts >= 0))
        repeat_ids, distinct_keys = numbered(
            nodes[leaves].astype(np.int64) * len(doc_ids) + contexts[leaves]
        )
        min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, repeat_ids, doc_ids[leaves])
        duplicates = leaves[doc_ids[leaves] > min_doc_ids[repeat_ids]]
        starts[duplicates] = n_before[duplicates] - context_length
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + size)
    matched = np.flatnonzero(ends)
    return matched, starts[matched], ends[matched]
