"""Array representation of tokenized texts, so that tasks can process whole batches with vectorized operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning zero-based codes and the distinct values they index."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the hash of its next element."""
    return (hashes ^ (hashes >> np.uint64(29))) * _GOLDEN_RATIO + next_hashes


def hash_skipgrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram defined by the ascending ``offsets`` at every position where it fits."""
    n = max(len(hashes) - offsets[-1], 0)
    result = hashes[offsets[0] :][:n]
    for offset in offsets[1:]:
        result = combine_hashes(result, hashes[offset:][:n])
    return result


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, encoder: Callable = numbered) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace (space and characters 9 to 13). A null text has no words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts.fill_null("")), encoder)

    @classmethod
    def of_lists(
        cls, token_lists: pa.ListArray, encoder: Callable = numbered
    ) -> TokenizedTexts:
        """Build from one list of tokens per text, dropping empty strings."""
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(*encoder(token_lists.flatten()), offsets)._without_empty()

    def _without_empty(self) -> TokenizedTexts:
        is_nonempty = pc.binary_length(self.vocabulary).to_numpy() > 0
        if is_nonempty.all():
            return self
        keep_mask = is_nonempty[self.codes]
        return TokenizedTexts(
            self.codes[keep_mask],
            self.vocabulary,
            lengths_to_offsets(keep_mask)[self.bounds],
        )

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Return the texts with each vocabulary entry replaced, dropping words that become empty."""
        codes, vocabulary = numbered(replacements)
        return TokenizedTexts(
            codes[self.codes], vocabulary, self.bounds
        )._without_empty()

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall within any ``[start, end)`` span."""
        n = len(self.codes) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n)
            )[:-1]
            > 0
        )

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words in each segment of ``positions`` into a space-separated string."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes[positions]), offsets), " "
        )
