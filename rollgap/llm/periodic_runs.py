"""Detect periodic repetition, which is common in generated and scraped text, using a grammar-compressed form.

A *run* is a maximal span in which words ``period`` apart are equal and that has no smaller period. In the text's
derivation tree, the lowest node covering a whole run has its cut (the boundary between its children) inside that run.
Runs crossing the cut are therefore computed once per rule, regardless of how often the rule is used. They are then
shifted to every occurrence of the rule, and overlapping fragments of the same run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollgap.llm.re_pair import Derivation, Grammar
from rollgap.llm.tasks import compute_text_columns
from rollgap.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

MIN_REPEATS = 4
MIN_WORDS = 6

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_FINGERPRINT_BASE = np.uint64(0x9E3779B97F4A7C15)

# Rules are processed in blocks that expand to about this many words in total.
_BLOCK_WORDS = 1 << 20


class _PeriodIndex:
    """Rolling-hash index for periodicity queries on a sequence of word codes."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._powers = np.cumprod(np.full(len(codes), _FINGERPRINT_BASE))
        self._sums = np.append(
            np.uint64(0), np.cumsum(codes.astype(np.uint64) * self._powers)
        )

    def may_be_square(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Check whether two consecutive periods have equal fingerprints. There are no false negatives."""
        first, middle, last = (self._sums[starts + n * periods] for n in range(3))
        return (middle - first) * self._powers[periods - 1] == last - middle

    def extent(
        self,
        anchors: np.ndarray,
        periods: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> np.ndarray:
        """Return the start and end of the longest periodic span around each anchor, within ``lows`` and ``highs``."""
        lengths = highs - lows - periods
        positions = concat_ranges(lows, lengths)
        offsets = lengths_to_offsets(lengths)
        mismatches = np.flatnonzero(
            self._codes[positions]
            != self._codes[positions + np.repeat(periods, lengths)]
        )
        breaks = np.concatenate([[-1], mismatches, offsets[-1:]])
        shifts = lows - offsets[:-1]
        next_break = np.searchsorted(breaks, anchors - shifts)
        starts = breaks[next_break - 1] + 1 + shifts
        ends = breaks[next_break] + periods + shifts
        return np.stack([np.maximum(starts, lows), np.minimum(ends, highs)])


def _find_crossing_runs(
    text: _PeriodIndex, tree: Derivation, nodes: np.ndarray, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield the node, period, start and end of each run that crosses a node's cut, clipped to that node's span.

    A run of four periods has two of them on one side of the cut, so only squares adjacent to the cut are extended.
    The shortest period is processed first, because its run covers all multiples of that period.
    """
    nodes, is_left = np.repeat(nodes, 2), np.tile([True, False], len(nodes))
    lows = tree.starts[nodes]
    cuts = tree.cuts[nodes]
    highs = tree.ends[nodes]
    max_periods = np.minimum(
        np.where(is_left, cuts - lows, highs - cuts) // 2, (highs - lows) // min_repeats
    )
    sides = np.repeat(np.arange(len(nodes)), max_periods)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    anchors = cuts[sides] - 2 * periods * is_left[sides]
    pending = text.may_be_square(anchors, periods)

    while pending.any():
        sides = sides[pending]
        periods = periods[pending]
        anchors = anchors[pending]
        is_shortest = np.diff(sides, prepend=-1) > 0
        side = sides[is_shortest]
        period = periods[is_shortest]
        start, end = text.extent(anchors[is_shortest], period, lows[side], highs[side])
        is_square = end >= anchors[is_shortest] + 2 * period
        is_run = (
            is_square
            & (start < cuts[side])
            & (cuts[side] < end)
            & (end - start >= min_repeats * period)
        )
        yield np.stack([nodes[side], period, start, end])[:, is_run]

        covered_lengths = (
            np.where(is_left[side], cuts[side] - start, end - cuts[side]) * is_square
        )
        pending = ~is_shortest & (
            2 * periods > covered_lengths[np.cumsum(is_shortest) - 1]
        )


def _merged(periods: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge intervals with the same period that overlap by at least one period. Distinct runs overlap by less."""
    periods, starts, ends = np.stack([periods, starts, ends])[
        :, np.lexsort([starts, periods])
    ]
    period_offsets = periods * (ends.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(ends + period_offsets)
    first_indices = np.flatnonzero(
        starts + period_offsets + periods > np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            periods[first_indices],
            starts[first_indices],
            np.maximum.reduceat(ends, first_indices),
        ]
    )


def find_runs(
    words: TokenizedTexts, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> np.ndarray:
    """Return the periods, starts and ends of all runs, as positions in ``words``, sorted by start and then period."""
    grammar = Grammar(words)
    # Every adjacent word pair in a run repeats, so the trees only need to span cuts within repeated pairs.
    cuts = grammar.repeated_cuts()
    grammar.re_pair(cuts)
    grammar.join(cuts)
    tree = grammar.derivation()
    period_index = _PeriodIndex(words.codes)

    n_uses = np.bincount(tree.rules)
    sizes = tree.ends - tree.starts
    first_uses = lengths_to_offsets(n_uses)[:-1]
    candidates = first_uses[sizes[first_uses] >= min_words]
    blocks = np.split(
        candidates,
        1 + np.flatnonzero(np.diff(np.cumsum(sizes[candidates]) // _BLOCK_WORDS)),
    )
    run_batches = [
        runs
        for block in blocks
        for runs in _find_crossing_runs(period_index, tree, block, min_repeats)
    ]
    crossing_runs = np.concatenate([np.empty((4, 0), np.int64), *run_batches], axis=1)
    crossing_runs = crossing_runs[:, crossing_runs[3] - crossing_runs[2] >= min_words]

    n_copies = n_uses[tree.rules[crossing_runs[0]]]
    nodes, periods, starts, ends = np.repeat(crossing_runs, n_copies, axis=1)
    shifts = tree.starts[concat_ranges(crossing_runs[0], n_copies)] - tree.starts[nodes]
    runs = _merged(periods, starts + shifts, ends + shifts)
    return runs[:, np.lexsort(runs[:2])]


def _compute_run_fields(
    texts: pa.Array, min_repeats: int, min_words: int
) -> dict[str, pa.Array]:
    words = TokenizedTexts.of(texts)
    periods, starts, ends = find_runs(words, min_repeats, min_words)
    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.record_batch(
        {"start": relative_starts, "length": ends - starts, "period": periods}
    ).to_struct_array()
    keep_mask = ~words.covered(starts + periods, ends)
    collapsed = words.joined(
        np.flatnonzero(keep_mask), lengths_to_offsets(keep_mask)[words.bounds]
    )
    return {"runs": to_list_array(runs, run_offsets), "collapsed": collapsed}


def with_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add the ``runs`` in ``text`` of at least ``min_repeats`` periods and ``min_words`` words, and ``collapsed``.

    Each run has a ``start`` (zero-based word index), ``length`` and ``period``. Runs are sorted by start and then
    period, and may overlap. ``collapsed`` drops every word of a run after its first period and joins the remaining
    words with single spaces. Words are split on ASCII whitespace and compared exactly.

    A null, empty or blank text has no runs and collapses to ``''``. A very long text is processed whole by one task,
    using memory linear in its word count. Rows, including duplicates, are processed independently with no shuffle.
    Other columns pass through unless their names match the new columns, and empty input gives an empty result.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be at least 4")

    def compute_runs(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return (_compute_run_fields(texts, min_repeats, min_words) for texts in batches)

    return docs.withColumns(compute_text_columns(compute_runs, _RESULT_SCHEMA))
