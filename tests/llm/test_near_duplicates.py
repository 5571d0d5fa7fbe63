import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from math import comb

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollgap.llm import near_duplicates
from rollgap.llm.near_duplicates import near_duplicate_components, find_similar_pairs
from rollgap.llm.shingles import ShingleGroup
from tests.llm.corpus import (
    row_counts,
    components,
    replace_words,
    make_df,
    is_near_duplicate,
    edge_case_documents,
    random_text,
    shingles,
)


def make_corpus():
    """Build a corpus with a near-duplicate cluster, a transitive chain, shared boilerplate and small-vocabulary texts."""
    rng = random.Random(1)
    original = random_text("original", 120)
    texts = [
        replace_words(
            original, *rng.sample(range(120), rng.randint(0, 3)), word=f"t{n}"
        )
        for n in range(90)
    ]
    texts += [
        " ".join(random_text("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    texts += [
        f"{random_text('boilerplate', 70)} {random_text(n, rng.randint(1, 12))}"
        for n in range(50)
    ]
    texts += [random_text(n, rng.randint(1, 40), n_distinct=2) for n in range(60)]
    texts += [original.upper(), "É a", "é A", "é\ta"]
    rng.shuffle(texts)
    return [*enumerate(texts, -7), (None, original), *edge_case_documents()]


@pytest.mark.parametrize("size, threshold, group_sets", [(3, 0.9, 6), (5, 0.8, 256)])
def test_components_match_brute_force(spark, size, threshold, group_sets):
    components_df = near_duplicate_components(
        make_df(spark, make_corpus()), size, threshold, group_sets
    )
    assert row_counts(components_df) == Counter(
        components(make_corpus(), size, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [row for row in make_corpus() if row[0] is not None and row[0] < 9000]
    canonical_ids = {
        shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    pairs_df, members_df = find_similar_pairs(
        make_df(spark, rows), 3, 0.9, group_sets=10
    )
    expected = [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if is_near_duplicate(a, b, 0.9)
    ]
    assert row_counts(pairs_df) == Counter(
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in expected
    )
    assert row_counts(members_df) == Counter(
        (doc_id, canonical_ids[shingles(text, 3)]) for doc_id, text in rows
    )


def test_connected_cluster_avoids_all_pairs_group_comparison(spark, monkeypatch):
    pair_counts = []
    original_open_groups = near_duplicates.open_groups

    def spy_open_groups(groups, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_open_groups(groups, pairs, threshold)

    monkeypatch.setattr(near_duplicates, "open_groups", spy_open_groups)
    rows = [
        (n, replace_words(random_text("original", 200), n % 200, word=f"t{n}"))
        for n in range(600)
    ]
    assert row_counts(
        near_duplicate_components(make_df(spark, rows), 3, 0.9, 10), "component_id"
    ) == {(0,): 600}
    assert sum(pair_counts) < 4 * 60


def make_form_letters(n_letters):
    """Return synthetic 120-word letters and their field values (12 fields, 6 options each). Some are near-duplicates."""
    rng = np.random.default_rng(n_letters)
    words = random_text("form", 120).split()
    values = rng.integers(6, size=(n_letters, 12), dtype=np.int8)
    values[::20] = np.where(
        rng.random(values[::20].shape) < 0.2, values[::20], values[1::20]
    )
    values, rows = np.unique(values, axis=0), []
    for doc_id, letter_values in enumerate(values):
        words[5::10] = [
            f"field{field}value{value}" for field, value in enumerate(letter_values)
        ]
        rows.append((doc_id, " ".join(words)))
    return rows, values


def expected_letter_components(rows, values):
    """Compute components by brute force. Skip pairs differing in over three fields, which cannot reach the threshold."""
    labels = np.arange(len(rows))
    for doc_id, text in rows:
        for candidate_id in np.flatnonzero(
            (values[:doc_id] != values[doc_id]).sum(axis=1) <= 3
        ):
            if is_near_duplicate(
                shingles(text, 3), shingles(rows[candidate_id][1], 3), 0.9
            ):
                low, high = sorted(labels[[doc_id, candidate_id]])
                labels[labels == high] = low
    return Counter(enumerate(labels.tolist()))


def test_fraction_of_group_pairs_compared_decreases_with_more_form_letters(
    spark, monkeypatch, record_property
):
    pair_counts = []
    compared_fractions = []
    original_open_groups = near_duplicates.open_groups

    def spy_open_groups(groups, pairs, threshold):
        pair_counts.append((pairs.count(), comb(groups.count(), 2)))
        return original_open_groups(groups, pairs, threshold)

    monkeypatch.setattr(near_duplicates, "open_groups", spy_open_groups)
    for n_letters in (4000, 16_000):
        rows, values = make_form_letters(n_letters)
        actual = row_counts(
            near_duplicate_components(make_df(spark, rows), 3, 0.9),
            "doc_id",
            "component_id",
        )
        assert (
            actual == expected_letter_components(rows, values)
            and sum(a != b for a, b in actual) > n_letters / 100
        )
        record_property(f"opened_of_{n_letters}", pair_counts[-1])
        compared_fractions.append(Fraction(*pair_counts[-1]))
    assert (
        compared_fractions[1] < 0.7 * compared_fractions[0]
        and compared_fractions[1] < 0.5
    )


def test_each_divider_bisects_sets_on_one_field():
    token_sets = [
        np.array([first, 10 + second, 20 + third, 99])
        for first, second, third in product(range(4), repeat=3)
    ]
    assert ShingleGroup.of(dict(enumerate(token_sets))).dividers(5) == [
        [0, 1],
        [10, 11],
        [20, 21],
    ]
    assert ShingleGroup.of({0: token_sets[0]}).dividers(5) == []


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=5
)


@given(
    SETS_STRATEGY, SETS_STRATEGY, st.fractions(Fraction(1, 10), 1, max_denominator=10)
)
def test_bounds_and_probes_have_no_false_negatives(left_sets, right_sets, threshold):
    left_group, right_group = (
        ShingleGroup.of({n: np.array(sorted(s)) for n, s in enumerate(sets)})
        for sets in (left_sets, right_sets)
    )
    expected = {
        (i, j)
        for i, a in enumerate(left_sets)
        for j, b in enumerate(right_sets)
        if len(a & b) >= threshold * len(a | b)
    }
    assert set(zip(*left_group.links(right_group, threshold)[:2])) == expected
    shared_tokens = np.intersect1d(left_group.tokens, right_group.tokens)
    if any(len(left_sets[i]) <= len(right_sets[j]) for i, j in expected):
        assert len(
            left_group.probes(shared_tokens, np.full(len(shared_tokens), 2), threshold)
        )


def test_empty_table(spark):
    assert near_duplicate_components(make_df(spark, [])).collect() == []
