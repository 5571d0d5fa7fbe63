"""Word-level Re-Pair grammar compression (Larsson and Moffat, 1999), vectorized over a batch of texts.

Re-Pair replaces a text's most frequent pair of adjacent symbols with a new symbol until no pair repeats. A replacement
never increases the frequency of a neighboring pair. A pair that outranks every pair it overlaps is therefore eventually
replaced unchanged, so a single pass can replace all such pairs across all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rollgap.llm.words import TokenizedTexts, numbered

# Multiplicative 32-bit hash for tie-breaking. Without it, ties would resolve left to right, only one per pass.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class Derivation:
    """The internal nodes of derivation trees, expressed as word positions.

    Node ``i`` applies rule ``rules[i]``. Its left symbol derives the words from ``starts[i]`` to ``cuts[i]``, and its
    right symbol those from ``cuts[i]`` to ``ends[i]``. Rule ids start at 0, and each rule's nodes are contiguous.
    """

    rules: np.ndarray
    starts: np.ndarray
    cuts: np.ndarray
    ends: np.ndarray


def _alternating_in_runs(continues_run: np.ndarray) -> np.ndarray:
    """Return a mask of the even offsets within each run. ``continues_run`` is false where a new run starts."""
    indices = np.arange(len(continues_run))
    return (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) % 2 == 0


class Grammar:
    """One grammar per text, with no symbols shared between texts. A *cut* is the boundary between two symbols."""

    def __init__(self, words: TokenizedTexts):
        terminals, unique_keys = numbered(
            words.owners() * len(words.vocabulary) + words.codes
        )
        self._n_terminals = self._n_symbols = len(unique_keys)
        self._symbol_at = terminals.astype(np.int64)
        self._start_before = np.arange(-1, len(terminals))
        self._end_after = np.arange(1, len(terminals) + 1)
        self._is_cut = np.ones(len(terminals) + 1, bool)
        self._is_cut[words.bounds] = False
        self._nodes = [np.empty((4, 0), np.int64)]

    def repeated_cuts(self) -> np.ndarray:
        """Return the cuts whose symbol pair has at least two non-overlapping occurrences in its text."""
        is_repeated = (np.bincount(self._symbol_at) > 1)[self._symbol_at]
        cuts = np.flatnonzero(self._is_cut)
        cuts = cuts[is_repeated[cuts] & is_repeated[self._start_before[cuts]]]
        pair_ids, _, counts = self._count_pairs(cuts)
        return cuts[counts[pair_ids] > 1]

    def re_pair(self, cuts: np.ndarray) -> None:
        """Replace the pairs at the given cuts, most frequent first, until no pair repeats."""
        while len(cuts):
            pair_ids, is_counted, counts = self._count_pairs(cuts)
            ranks = (
                counts << 32 | np.arange(len(counts)) * _HASH_MULTIPLIER & 0xFFFFFFFF
            )[pair_ids]
            conflicts = np.flatnonzero(
                self._overlaps_previous(cuts) & (pair_ids != np.roll(pair_ids, 1))
            )
            is_selected = counts > 1
            is_selected[
                pair_ids[conflicts - (ranks[conflicts - 1] < ranks[conflicts])]
            ] = False
            replace_mask = is_selected[pair_ids] & is_counted
            self._replace(
                cuts[replace_mask], (np.cumsum(is_selected) - 1)[pair_ids[replace_mask]]
            )
            cuts = cuts[~replace_mask & (counts[pair_ids] > 1)]

    def join(self, cuts: np.ndarray) -> None:
        """Merge the symbols at any of the given cuts that remain, using balanced trees of single-use rules."""
        while len(cuts := cuts[self._is_cut[cuts]]):
            selected_cuts = cuts[_alternating_in_runs(self._overlaps_previous(cuts))]
            self._replace(selected_cuts, np.arange(len(selected_cuts)))

    def derivation(self) -> Derivation:
        """Return all rule applications so far, sorted by rule id."""
        nodes = np.concatenate(self._nodes, axis=1)
        return Derivation(*nodes[:, np.argsort(nodes[0], kind="stable")])

    def _overlaps_previous(self, cuts: np.ndarray) -> np.ndarray:
        return self._start_before[cuts] == np.roll(cuts, 1)

    def _count_pairs(
        self, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each cut's pair id, a mask of counted occurrences (``aaa`` has one ``aa``), and each pair's count."""
        pair_ids, _ = numbered(
            self._symbol_at[self._start_before[cuts]] * self._n_symbols
            + self._symbol_at[cuts]
        )
        is_counted = _alternating_in_runs(
            self._overlaps_previous(cuts) & (pair_ids == np.roll(pair_ids, 1))
        )
        return pair_ids, is_counted, np.bincount(pair_ids[is_counted])

    def _replace(self, cuts: np.ndarray, symbol_offsets: np.ndarray) -> None:
        """Replace the non-overlapping pairs at ``cuts`` with new symbols, given as offsets from the next unused id."""
        starts = self._start_before[cuts]
        ends = self._end_after[cuts]
        symbols = self._n_symbols + symbol_offsets
        self._symbol_at[starts], self._end_after[starts], self._start_before[ends] = (
            symbols,
            ends,
            starts,
        )
        self._is_cut[cuts] = False
        self._nodes.append(np.stack([symbols - self._n_terminals, starts, cuts, ends]))
        self._n_symbols += int(symbol_offsets.max(initial=-1)) + 1
