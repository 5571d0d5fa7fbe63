from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollgap.llm.word_hashes import hash_words, numbered_by_hash
from rollgap.llm.words import numbered


@settings(deadline=None)
@given(st.lists(st.text("a\0é日", max_size=20)))
def test_hash_encoding_matches_exact_encoding_and_ignores_adjacent_words(words):
    strings = pa.array(["cut off", *words, *words])[1:]
    (codes, vocabulary), (exact_codes, exact_vocabulary) = numbered_by_hash(
        strings
    ), numbered(strings)
    assert codes.tolist() == exact_codes.tolist() and vocabulary == exact_vocabulary
    assert hash_words(strings).tolist() == 2 * [
        hash_words(pa.array([word]))[0] for word in words
    ]


def test_similar_words_have_distinct_uniformly_distributed_hashes():
    words = [
        "".join(letters)
        for length in range(18)
        for letters in product("\0a", repeat=length)
    ]
    hashes = hash_words(pa.array(words))
    assert len(np.unique(hashes)) == len(words)
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        assert np.bincount(byte).max() < 1.2 * len(words) / 256
