"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree packs the rank of the pair starting at symbol ``i`` into its high bits and the position into
its low bits. Each internal node holds the minimum of its children, so the root is the leftmost pair of lowest rank. A
merge updates three leaves and their ancestors, so a word of ``n`` symbols takes ``O(n log n)`` time in the worst case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from rollgap.llm.words import lengths_to_offsets

_NO_PAIR = np.iinfo(np.int64).max
_REMOVED = -1

# Trees of equal width are vectorized in batches of this many leaves. For only a few trees, a scalar loop is faster.
_LOCKSTEP_LEAVES = 1 << 16
_LOCKSTEP_TREES = 12


class Merges:
    """BPE merge table. Rank ``r`` merges ids ``left[r]`` and ``right[r]`` into ``merged[r]``; lower ranks go first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index((left.astype(np.int64) << 32) + right)
        self._merged = merged
        self._rank_of = dict(zip(self._pairs.tolist(), range(len(merged))))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbol ids until no mergeable pair remains, and return the token ids and word offsets."""
        ids = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Each tree has a padding leaf, so the last symbol also has a right neighbour, which never merges.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            word_indices = np.flatnonzero(heights == height)
            positions = np.arange(1 << height)
            batch_size = max(_LOCKSTEP_LEAVES >> height, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                mask = positions < lengths[batch, None]
                symbol_indices = (offsets[batch, None] + positions)[mask]
                rows = np.full(mask.shape, _REMOVED)
                rows[mask] = ids[symbol_indices]
                trees = self._plant(rows, height)
                if len(batch) >= _LOCKSTEP_TREES:
                    self._merge_together(rows, trees, height)
                else:
                    rows[:] = [
                        self._merge_alone(*word, height)
                        for word in zip(rows.tolist(), trees.tolist())
                    ]
                ids[symbol_indices] = rows[mask]
        keep_mask = ids != _REMOVED
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray, height: int
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32) + right)
        return np.where(ranks >= 0, (ranks << height) + positions, _NO_PAIR)

    def _plant(self, rows: np.ndarray, height: int) -> np.ndarray:
        """Build one segment tree per row. The root is node 1, and node ``k`` has children ``2k`` and ``2k + 1``."""
        trees = np.full((len(rows), 2 << height), _NO_PAIR)
        word, pos = np.nonzero(rows[:, 1:] != _REMOVED)
        trees[word, (1 << height) + pos] = self._leaves(
            rows[word, pos], rows[word, pos + 1], pos, height
        )
        for level in reversed(range(height)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        return trees

    def _merge_together(self, rows: np.ndarray, trees: np.ndarray, height: int) -> None:
        """Merge all rows in place, one merge per unfinished row per pass. Rows are indexed as one flat array."""
        width = 1 << height
        ids, nodes = rows.reshape(-1), trees.reshape(-1)
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1
        prev_pos[::width] += width
        active = np.arange(0, len(ids), width)
        while len(active := active[nodes[2 * active + 1] != _NO_PAIR]):
            roots = nodes[2 * active + 1]
            left = active + (roots & (width - 1))
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = self._merged[roots >> height], _REMOVED
            next_pos[left], prev_pos[after] = after, left

            starts = np.concatenate([before, left])
            ends = np.concatenate([left, after])
            leaves = self._leaves(ids[starts], ids[ends], starts & (width - 1), height)
            tree_offset = np.tile(2 * active, 3)
            node = width + (np.concatenate([starts, right]) & (width - 1))
            nodes[tree_offset + node] = np.concatenate(
                [leaves, np.full(len(active), _NO_PAIR)]
            )
            for _ in range(height):
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def _merge_alone(self, ids: list[int], nodes: list[int], height: int) -> list[int]:
        """Merge a single word. This is the scalar equivalent of ``_merge_together``."""
        width = 1 << height
        next_pos = list(range(1, width + 1))
        prev_pos = [width - 1, *range(width - 1)]

        def update_leaf(pos: int, rank: int | None) -> None:
            node = width + pos
            nodes[node] = _NO_PAIR if rank is None else (rank << height) + pos
            while node > 1 and nodes[node >> 1] != (
                minimum := min(nodes[node], nodes[node ^ 1])
            ):
                node >>= 1
                nodes[node] = minimum

        while nodes[1] != _NO_PAIR:
            rank, left = divmod(nodes[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = int(self._merged[rank]), _REMOVED
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, None)
            update_leaf(before, self._rank_of.get((ids[before] << 32) + ids[left]))
            update_leaf(left, self._rank_of.get((ids[left] << 32) + ids[after]))
        return ids
