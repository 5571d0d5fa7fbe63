import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollgap.llm import bpe
from rollgap.llm.bpe import Vocabulary, with_decoded, with_token_ids
from rollgap.llm.merge_tree import Merges
from rollgap.llm.words import lengths_to_offsets
from tests.llm.corpus import row_counts, make_df, edge_case_documents

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY = Vocabulary.load(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = bpe._Encoder(VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "'s",
        "'S",
        "''ll",
        "don't",
        " ",
        "\n",
        "?",
    ),
    *("ΟΔΟΣ", "İ", "ſ", "ß", "e\u0301", "\u0301", "\u0338", "\u00a0", "\u0085"),
    *("\x1c", "\x00", "\u00ad", "½²3", "\u212a"),
    *(
        "日本語",
        "한",
        "👩\u200d👩\u200d👧",
        "\U00011b00",
        "aaaaaaa",
        "banana",
        "µ",
        "ª",
    ),
]


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_matches_reference_tokenizer_on_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        (1, "".join(EDGE_CASE_FRAGMENTS)),
        (2, " ".join(EDGE_CASE_FRAGMENTS)),
        (3, " ".join(map(chr, range(0x500)))),
    ]
    encoded_df = with_token_ids(make_df(spark, rows), VOCABULARY, decoded=True)
    expected_ids = [reference_token_ids(text) for _, text in rows]
    assert row_counts(
        encoded_df, "doc_id", "n_tokens", "ids", "decoded", "key"
    ) == Counter(
        (
            doc_id,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            LIBRARY.decode(token_ids, skip_special_tokens=False),
            "clash",
        )
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(), max_size=12).map(
            "".join
        ),
        min_size=1,
        max_size=30,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("n_words", [3, 400])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    rules = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (0, 1, 5),
        (3, 2, 6),
        (4, 3, 7),
        (1, 1, 8),
        (2, 0, 9),
    ]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}

    def apply_merges_naively(word):
        while candidates := [
            (ranks[pair], position)
            for position, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, position = min(candidates)
            word[position : position + 2] = [rules[rank][2]]
        return word

    rng = np.random.default_rng(0)
    words = [rng.integers(0, 2, length) for length in rng.integers(0, 40, n_words)]
    ids, offsets = Merges(*np.array(rules).T).apply(
        np.concatenate(words), lengths_to_offsets([len(word) for word in words])
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        apply_merges_naively(word.tolist()) for word in words
    ]


def test_decodes_stored_ids(spark):
    ids = reference_token_ids("Unbelievably  GRÜN, isn't it?<|endoftext|>")
    stored_df = spark.createDataFrame(
        [(np.array([*ids, 2**32 - 1], "<u4").tobytes(),), (None,), (b"\1",)],
        "ids binary",
    )
    expected_text = LIBRARY.decode(ids, skip_special_tokens=False)
    assert row_counts(with_decoded(stored_df, VOCABULARY), "decoded") == {
        (expected_text,): 1,
        ("",): 2,
    }
    readable_counts = row_counts(
        with_decoded(stored_df, VOCABULARY, readable=True), "decoded"
    )
    assert readable_counts == {
        ("unbelievably grün , isn 't it ? <|endoftext|>",): 1,
        ("",): 2,
    }


def test_empty_table(spark):
    assert with_token_ids(make_df(spark, []), VOCABULARY).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
