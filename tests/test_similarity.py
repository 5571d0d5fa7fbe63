import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollgap.functions.similarity import (
    character_signatures,
    may_reach_cutoff,
    ratio,
    ratio_ceilings,
    ratios,
    similarity,
)
from tests import brute_force
from tests.tables import make_df, collect_sorted

TEXT_STRATEGY = st.text("AB é𝟕", max_size=90)


@settings(deadline=None, max_examples=400)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_ratio_matches_stdlib(a, b):
    assert ratio(a, b) == brute_force.ratio(a, b)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(*[st.text("AB\0é𝟕", max_size=70)] * 2), max_size=20))
def test_batch_ratios_match_stdlib(pairs):
    left = [a for a, _ in pairs]
    right = [b for _, b in pairs]
    assert ratios(left, right).tolist() == list(map(brute_force.ratio, left, right))


def test_batch_ratios_match_stdlib_at_word_size_boundaries():
    rng = random.Random(5)
    lengths = [0, 1, 2, 16, 31, 32, 33, 63, 64, 65]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("A", "AB", "ABC", "ABCDEFGH") * 2
    ]
    left, right = zip(*product(texts, repeat=2))
    assert ratios(left, right).tolist() == list(map(brute_force.ratio, left, right))


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=5),
    st.lists(TEXT_STRATEGY, min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_ratio_upper_bounds_hold_for_both_argument_orders(left, right, repeats):
    left = [text * repeats for text in left]
    for text, upper_bounds in zip(left, ratio_ceilings(left, right)):
        for other, upper_bound in zip(right, upper_bounds):
            assert max(ratio(text, other), ratio(other, text)) <= upper_bound <= 1


def test_ratio_is_asymmetric():
    assert ratio("100 DIET ST 78701", "100 TIDE ST 78701") == 15 / 17
    assert ratio("100 TIDE ST 78701", "100 DIET ST 78701") == 14 / 17


def test_ratio_does_not_truncate_long_strings():
    assert ratio("A" * 300 + "X", "A" * 300 + "Y") == pytest.approx(300 / 301)


def test_similarity_treats_null_as_empty_string(spark):
    pairs_df = make_df(
        spark, "a string, b string", [(None, None), (None, "x"), ("ab", "b")]
    )
    assert collect_sorted(pairs_df.select("a", "b", similarity("a", "b"))) == [
        (None, None, 1),
        (None, "x", 0),
        ("ab", "b", 2 / 3),
    ]


@settings(deadline=None)
@given(st.lists(st.text("AB0p é😀\0", max_size=70), min_size=1, max_size=4))
def test_signature_prefilter_has_no_false_negatives(texts):
    signatures = character_signatures(texts)
    for a, b in product(range(len(texts)), repeat=2):
        assert may_reach_cutoff(
            signatures[[a]], signatures[[b]], ratio(texts[a], texts[b])
        ).all()
