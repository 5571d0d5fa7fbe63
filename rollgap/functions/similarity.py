"""Ratcliff-Obershelp similarity for address keys, implemented as Arrow UDFs because Spark has no built-in for it."""

from collections.abc import Sequence
from itertools import zip_longest
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_WORD_BITS = 31
_WORD_MASK = (1 << _WORD_BITS) - 1
_MATRIX_CELLS = 30_000
_BATCH_PAIRS = 2048
_CHAR_SIGNATURE_DTYPE = np.dtype([("length", "i8"), ("once", "u8"), ("twice", "u8")])


def ratio(a: str, b: str) -> float:
    """Return twice the number of matching characters divided by the combined length. The score is not symmetric.

    The longest common substring is matched first (ties go to the earliest in ``a``, then in ``b``), and the process
    repeats on the segments to either side. No characters are treated as junk, regardless of string length.
    """
    if a == b:
        return 1.0
    n_matched, stack = 0, [(a, b)]
    while stack:
        left, right = stack.pop()
        left_start = length = position = 0
        while right and position + length < len(left):
            if left[position : position + length + 1] in right:
                left_start, length = position, length + 1
            else:
                position += 1
        if length:
            right_start = right.find(left[left_start : left_start + length])
            stack += (left[:left_start], right[:right_start]), (
                left[left_start + length :],
                right[right_start + length :],
            )
            n_matched += length
    return 2 * n_matched / (len(a) + len(b))


def _match_bitmasks(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray, word: np.dtype
) -> np.ndarray:
    """For each left-string position and pair, build a bitmask of the right-string positions with the same character."""
    height = max(lengths[0].max(), 1)
    width = 8 * word.itemsize
    left_codes, right_codes = (
        texts.astype(f"U{n}").view(np.int32).reshape(-1, n)
        for texts, n in ((left, height), (right, width))
    )
    left_codes[np.arange(height) >= lengths[0, :, None]] = -1
    right_codes[np.arange(width) >= lengths[1, :, None]] = -2
    return (
        np.packbits(left_codes.T[:, :, None] == right_codes, bitorder="little")
        .view(word)
        .reshape(height, -1)
    )


def _longest_matches(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair, return the left start, right start and length of the first longest diagonal run of set bits."""

    def concat_runs(prefix: np.ndarray, suffix: np.ndarray, offset: int) -> np.ndarray:
        combined = np.zeros_like(prefix)
        np.bitwise_and(
            prefix[:-offset], suffix[offset:] >> offset, out=combined[:-offset]
        )
        return combined

    # Binary lifting: find where runs of length 1, 2, 4, ... start, then combine them to build the longest run,
    # one bit of its length at a time.
    levels = [masks]
    while (
        next_level := concat_runs(levels[-1], levels[-1], 1 << len(levels) - 1)
    ).any():
        levels.append(next_level)
    starts = masks
    lengths = np.zeros(masks.shape[1], int)
    for bit, level in reversed(list(enumerate(levels))):
        extended = np.where(lengths > 0, concat_runs(level, starts, 1 << bit), level)
        can_extend = extended.any(axis=0)
        starts = np.where(can_extend, extended, starts)
        lengths = lengths + can_extend * (1 << bit)
    left_starts = (starts != 0).argmax(axis=0)
    right_bits = starts[left_starts, np.arange(len(left_starts))]
    return left_starts, np.bitwise_count(~right_bits & (right_bits - 1)), lengths


def _count_matching_characters(masks: np.ndarray) -> np.ndarray:
    """Count matches per pair by repeatedly taking the longest match and clearing bits that cross or overlap it."""
    n_matched = np.zeros(masks.shape[1], int)
    active_pairs = np.arange(masks.shape[1])
    positions = np.arange(len(masks))[:, None]
    all_bits = ~masks.dtype.type(0)
    while (has_matches := masks.any(axis=0)).any():
        masks = masks.compress(has_matches, axis=1)
        active_pairs = active_pairs[has_matches]
        left_starts, right_starts, lengths = _longest_matches(masks)
        n_matched[active_pairs] += lengths
        before_mask = ~(all_bits << right_starts)
        after_mask = all_bits << (right_starts + lengths).astype(masks.dtype)
        masks &= (positions < left_starts) * before_mask | (
            positions >= left_starts + lengths
        ) * after_mask
    return n_matched


def ratios(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Vectorized ``ratio``, using one machine word per character. Strings over 64 characters use the scalar version."""
    left, right = np.asarray(left, object), np.asarray(right, object)
    lengths = np.array(
        [np.fromiter(map(len, texts), int, len(texts)) for texts in (left, right)]
    )
    max_lengths = lengths.max(axis=0)
    scores = np.ones(len(left))
    for word, min_length in ((np.dtype("<u4"), 1), (np.dtype("<u8"), 33)):
        indices = np.flatnonzero(
            (max_lengths >= min_length) & (max_lengths <= 8 * word.itemsize)
        )
        indices = indices[np.argsort(lengths[0, indices], kind="stable")]
        for batch in (
            indices[start : start + _BATCH_PAIRS]
            for start in range(0, len(indices), _BATCH_PAIRS)
        ):
            masks = _match_bitmasks(left[batch], right[batch], lengths[:, batch], word)
            scores[batch] = (
                2 * _count_matching_characters(masks) / lengths[:, batch].sum(axis=0)
            )
    scores[max_lengths > 64] = list(
        map(ratio, left[max_lengths > 64], right[max_lengths > 64])
    )
    return scores


def _lcs_lengths(rows: list[str], columns: list[str], n_words: int) -> np.ndarray:
    """Compute the longest common subsequence length for each row/column pair, bit-parallel (Hyyrö, 2004).

    Each row must fit in ``n_words`` words at one bit per character; each word's top bit is reserved for the carry.
    """
    alphabet = {char: code for code, char in enumerate(set().union(*rows), start=1)}
    char_masks = np.zeros((n_words, len(alphabet) + 1, len(rows)), np.uint32)
    for position, chars in enumerate(zip_longest(*rows)):
        word, bit = divmod(position, _WORD_BITS)
        char_masks[
            word, [alphabet.get(char, 0) for char in chars], np.arange(len(rows))
        ] |= (1 << bit)
    char_masks[:, 0] = 0

    lengths = np.empty((len(columns), len(rows)), np.int32)
    length_order = np.argsort([len(text) for text in columns])
    for batch in np.array_split(
        length_order, min(len(columns), 1 + lengths.size // _MATRIX_CELLS)
    ):
        unmatched = np.full((n_words, len(batch), len(rows)), _WORD_MASK, np.uint32)
        for chars in zip_longest(*(columns[column] for column in batch)):
            codes = [alphabet.get(char, 0) for char in chars]
            total = None
            for word, word_masks in zip(unmatched, char_masks):
                matches = word & word_masks.take(codes, axis=0)
                total = (
                    word + matches
                    if total is None
                    else word + matches + (total >> _WORD_BITS)
                )
                word ^= matches
                word |= total
                word &= _WORD_MASK
        lengths[batch] = n_words * _WORD_BITS - np.bitwise_count(unmatched).sum(axis=0)
    return lengths.T


def ratio_ceilings(rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
    """Compute a matrix of upper bounds on ``ratio`` in either direction, at well under 1% of its cost.

    The characters matched by ``ratio`` form a common subsequence, so the LCS length bounds their count. Any prefix
    and suffix shared by all strings, such as house number and ZIP, count toward the LCS without being compared.
    """
    texts = [*rows, *columns]
    prefix_len = len(commonprefix(texts))
    suffix_len = len(commonprefix([text[prefix_len:][::-1] for text in texts]))
    trimmed = [text[prefix_len : len(text) - suffix_len] for text in texts]
    n_words = np.array(
        [1 << (len(text) // _WORD_BITS).bit_length() for text in trimmed[: len(rows)]]
    )

    lcs_lengths = np.full((len(rows), len(columns)), prefix_len + suffix_len, np.int32)
    for size in np.unique(n_words).tolist():
        indices = np.flatnonzero(n_words == size)
        lcs_lengths[indices] += _lcs_lengths(
            [trimmed[row] for row in indices], trimmed[len(rows) :], size
        )
    total_lengths = np.add.outer(
        [len(text) for text in rows], [len(text) for text in columns]
    )
    return np.divide(
        2 * lcs_lengths,
        total_lengths,
        out=np.ones(total_lengths.shape),
        where=total_lengths > 0,
    )


def character_signatures(texts: Sequence[str]) -> np.ndarray:
    """Return each string's length and bitmasks of which of 64 character buckets occur at least once and at least twice."""
    lengths = np.fromiter(map(len, texts), int, len(texts))
    buckets = (np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") & 63).astype(
        np.uint8
    )
    offsets = np.cumsum(lengths) - lengths
    active = np.arange(len(texts))
    once, twice = np.zeros((2, len(texts)), np.uint64)
    for position in range(lengths.max(initial=0)):
        active = active[lengths[active] > position]
        bits = np.uint64(1) << buckets[offsets[active] + position]
        seen = once[active]
        twice[active] |= seen & bits
        once[active] = seen | bits
    signatures = np.empty(len(texts), _CHAR_SIGNATURE_DTYPE)
    signatures["length"], signatures["once"], signatures["twice"] = lengths, once, twice
    return signatures


def may_reach_cutoff(left: np.ndarray, right: np.ndarray, cutoff: float) -> np.ndarray:
    """Check whether strings with these ``character_signatures`` could reach a ``ratio`` of ``cutoff`` in either direction.

    Surplus occurrences of a character in one string cannot be matched. This bound is looser than
    ``ratio_ceilings``, but takes only a few operations per pair.
    """

    def max_matches(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return source["length"] - sum(
            np.bitwise_count(source[field] & ~target[field])
            for field in ("once", "twice")
        )

    upper_bound = np.minimum(max_matches(left, right), max_matches(right, left))
    return upper_bound >= (cutoff - 1e-9) / 2 * (left["length"] + right["length"])


def to_string_array(strings: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a NumPy array of Python strings, replacing nulls with empty strings."""
    return strings.fill_null("").to_numpy(zero_copy_only=False)


def similarity(a: Column | str, b: Column | str) -> Column:
    """Compute ``ratio`` for two string columns. Nulls are treated as empty strings."""

    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(ratios(to_string_array(left), to_string_array(right)))

    return similarity_udf(a, b)


def bidirectional_similarity(a: Column | str, b: Column | str) -> Column:
    """Return a struct of ``ratio(a, b)`` as ``forth`` and ``ratio(b, a)`` as ``back``. Nulls are treated as empty."""

    @arrow_udf("forth double, back double")
    def bidirectional_similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        texts = to_string_array(left), to_string_array(right)
        return pa.record_batch(
            {"forth": ratios(*texts), "back": ratios(*texts[::-1])}
        ).to_struct_array()

    return bidirectional_similarity_udf(a, b)
