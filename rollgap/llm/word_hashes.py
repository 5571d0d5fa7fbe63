"""Vectorized hashing and dictionary encoding of short strings, for operators that identify words only by hash."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from rollgap.llm.words import hash_strings

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# SplitMix64 constants: the increment and the finaliser's shifts and multipliers (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)

_MAX_VECTORIZED_BYTES = 16
_LENGTH_SEEDS = np.arange(1, _MAX_VECTORIZED_BYTES + 2, dtype=np.uint64) * np.uint64(
    _INCREMENT
)

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across tasks.

    The input must not contain nulls. Short strings are vectorized; only long ones are hashed individually.
    """
    words, hashes = words.cast(pa.string()), np.empty(len(words), np.uint64)
    if not len(words):
        return hashes
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    padded_bytes = np.pad(np.frombuffer(data or b"", np.uint8), (0, 8))
    lengths = np.diff(bounds)
    uint64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
    for batch_start in range(0, len(words), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        starts = bounds[:-1][batch].astype(np.intp)
        sizes = lengths[batch].astype(np.intp)
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        batch_hashes = _mix_bits(prefixes + _LENGTH_SEEDS.take(sizes, mode="clip"))
        long_idx = np.flatnonzero(sizes > 8)
        batch_hashes[long_idx] = _mix_bits(
            batch_hashes[long_idx] ^ uint64_view[(starts + sizes)[long_idx] - 8]
        )
        hashes[batch] = batch_hashes
    fallback_idx = np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES)
    hashes[fallback_idx] = hash_strings(words.take(fallback_idx))
    return hashes


def numbered_by_hash(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode strings like ``numbered``, but compare them by ``hash_words``, which is faster."""
    codes, unique_hashes = pd.factorize(
        hash_words(words), size_hint=len(words) // 4 + 1
    )
    representative_idx = np.empty(len(unique_hashes), np.intp)
    representative_idx[codes] = np.arange(len(words))
    return codes, words.take(representative_idx)
