"""Word shingle sets, and the operations that a similarity join task runs on one or two groups of them."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollgap.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    hash_skipgrams,
    find_sorted_indices,
    concat_ranges,
    segment_sums,
)

# Count overlaps in blocks of this many tokens to bound matrix size and keep float32 sums exact.
_TOKENS_PER_BLOCK = 8192


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hash tokens, after ASCII lowercasing.

    A text with fewer than ``size`` words produces a single token, and a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = words.counts()
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    n_shingles = np.maximum(counts + padding - size + 1, 0)
    tokens = hash_skipgrams(hashes, range(size))[
        concat_ranges(lengths_to_offsets(counts + padding)[:-1], n_shingles)
    ].view(np.int64)

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = tokens[1:] != tokens[:-1]
    is_first[offsets[:-1][n_shingles > 0]] = True
    return np.split(tokens[is_first], lengths_to_offsets(is_first)[offsets[1:-1]])


@dataclass(frozen=True)
class ShingleGroup:
    """A group of shingle sets. ``tokens`` is their sorted union; ``cells`` holds each set's indices into it."""

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, sets: dict[int, np.ndarray]) -> ShingleGroup:
        tokens, cells = np.unique(
            np.concatenate(list(sets.values())), return_inverse=True
        )
        return cls(
            np.array(list(sets)),
            np.array([len(s) for s in sets.values()]),
            tokens,
            cells.astype(np.int32),
        )

    def to_bytes(self) -> bytes:
        header = np.concatenate(
            [[len(self.nodes), len(self.tokens)], self.nodes, self.sizes, self.tokens]
        )
        return header.astype("<i8").tobytes() + self.cells.astype("<i4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShingleGroup:
        n_sets, n_tokens = np.frombuffer(data, "<i8", 2)
        header = np.frombuffer(data, "<i8", 2 + 2 * n_sets + n_tokens)
        return cls(
            *np.split(header[2:], [n_sets, 2 * n_sets]),
            np.frombuffer(data, "<i4", offset=header.nbytes),
        )

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.nodes)), self.sizes)

    def probes(
        self, shared_tokens: np.ndarray, n_groups: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return prefix filter tokens: any other group with an equal-size or larger match for a set here contains one.

        Such a match lacks at most ``(1 - t) / (1 + t)`` of the set's tokens, so probing one more than that is enough.
        Tokens that occur in the fewest groups are chosen. ``shared_tokens`` are the tokens found in more than one
        group, and ``n_groups`` gives the group count for each.
        """
        group_counts = np.ones(len(self.tokens), np.int64)
        group_counts[np.searchsorted(self.tokens, shared_tokens)] = n_groups
        rarest_first = self.cells[
            np.lexsort([group_counts[self.cells], self._owners()])
        ]
        max_missing_ratio = (1 - threshold) / (1 + threshold)
        n_probes = (
            self.sizes * max_missing_ratio.numerator // max_missing_ratio.denominator
            + 1
        )
        probe_indices = rarest_first[
            concat_ranges(lengths_to_offsets(self.sizes)[:-1], n_probes)
        ]
        return self.tokens[np.unique(probe_indices[group_counts[probe_indices] > 1])]

    def dividers(self, max_splits: int) -> list[list[int]]:
        """Return up to ``max_splits`` token lists, each chosen so that about half of the sets contain a token from it.

        Tokens in a list never co-occur in a set, like the values of a categorical field, so the two halves have
        different unions. Each list uses only tokens that appear on both sides of every earlier split.
        """
        n_sets = len(self.nodes)
        counts = np.bincount(self.cells)
        candidates = np.flatnonzero((counts > 1) & (3 * counts <= 2 * n_sets))
        candidates = candidates[np.argsort(-counts[candidates], kind="stable")][
            :_TOKENS_PER_BLOCK
        ]
        columns = np.full(len(self.tokens), -1)
        columns[candidates] = np.arange(len(candidates))
        incidence = _incidence_matrix(
            self._owners(), columns[self.cells], n_sets, len(candidates)
        )
        counts = counts[candidates]

        splits = []
        is_eligible = np.ones(len(candidates), bool)
        while len(splits) < max_splits and is_eligible.any():
            selected = []
            cooccurrences = np.zeros(len(candidates))
            for column in np.flatnonzero(is_eligible):
                if (
                    not cooccurrences[column]
                    and 2 * counts[selected].sum() + counts[column] <= n_sets
                ):
                    selected.append(column)
                    cooccurrences += incidence[:, column] @ incidence
            is_eligible &= (cooccurrences > 0) & (cooccurrences < counts)
            splits.append(self.tokens[candidates[selected]].tolist())
        return splits

    def may_link(
        self, union: np.ndarray, min_size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the sets that could match in another group, given only its union and minimum set size.

        A set's overlap with the union is an upper bound on its overlap with any member.
        """
        max_overlap = segment_sums(
            (find_sorted_indices(union, self.tokens) >= 0)[self.cells],
            lengths_to_offsets(self.sizes),
        )
        return threshold.denominator * max_overlap >= threshold.numerator * (
            self.sizes + np.maximum(min_size - max_overlap, 0)
        )

    def links(
        self, other: ShingleGroup, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return node ids and Jaccard similarity for all pairs across the two groups that meet the threshold."""
        p, q = threshold.numerator, threshold.denominator
        columns = find_sorted_indices(other.tokens, self.tokens)[self.cells]
        is_candidate = self.may_link(other.tokens, other.sizes.min(), threshold)
        candidates = np.flatnonzero(is_candidate)

        overlaps = np.zeros((len(candidates), len(other.nodes)), np.int64)
        if len(candidates):
            cell_mask = is_candidate[self._owners()]
            rows = (np.cumsum(is_candidate) - 1)[self._owners()[cell_mask]]
            columns = columns[cell_mask]
            for start in range(0, len(other.tokens), _TOKENS_PER_BLOCK):
                width = min(_TOKENS_PER_BLOCK, len(other.tokens) - start)
                left = _incidence_matrix(rows, columns - start, len(candidates), width)
                right = _incidence_matrix(
                    other._owners(), other.cells - start, len(other.nodes), width
                )
                overlaps += (left @ right.T).astype(np.int64)
        union_sizes = self.sizes[candidates, None] + other.sizes - overlaps
        i, j = np.nonzero(q * overlaps >= p * union_sizes)
        return (
            self.nodes[candidates[i]],
            other.nodes[j],
            overlaps[i, j] / union_sizes[i, j],
        )


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build a matrix with ones at the given coordinates, ignoring out-of-bounds columns."""
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((height, width), np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
