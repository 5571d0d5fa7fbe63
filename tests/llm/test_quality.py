from collections import Counter

import numpy as np
import pytest

from rollgap.llm.decision_list import Condition, Rule, _find_best_condition, learn_rules
from rollgap.llm.quality import learn_quality_rules, with_quality
from tests.llm.corpus import (
    row_counts,
    base_quality_counts,
    make_df,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_and_base_rules_match_reference_on_edge_cases(spark):
    phrase = random_text("run", 15)
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        f"{phrase} {phrase} {random_text(2, 70)}",
        f"{phrase} {phrase} {random_text(2, 69)}",
    ]
    texts += [
        "a\n \n \na\na \n\na\r\n<#|>&\n \n ",
        *(random_text(n, 60, n_distinct=2) for n in range(20)),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    expected_counts = [base_quality_counts(text) for _, text in rows]
    expected_failed = [
        n_words < 20 or 100 * n_repeated > 30 * n_words
        for n_words, *_, n_repeated in expected_counts
    ]
    assert expected_failed[:4] == [True, False, False, True]
    assert row_counts(
        with_quality(make_df(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    ) == Counter(
        (doc_id, *counts, failed, not failed)
        for (doc_id, _), counts, failed in zip(rows, expected_counts, expected_failed)
    )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def make_dataset(n):
        features = {name: rng.random(n) for name in "abcde"}
        return features, (features["a"] > 0.85) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    train_features, train_labels = make_dataset(4000)
    rules = learn_rules(train_features, train_labels ^ (rng.random(4000) < 0.03))
    test_features, test_labels = make_dataset(4000)
    assert len(rules) <= 4
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.98


def test_rejection_reason_is_first_matching_rule(spark):
    rules = [
        Rule((Condition("upper_word_share", True, 0.5),)),
        Rule((Condition("mean_word_length", False, 9),)),
    ]
    rows = [
        (1, random_text(1, 30).upper()),
        (2, random_text(1, 30)),
        (3, random_text(1, 30).replace("w", "wwwwwwww")),
        (4, "SHORT"),
    ]
    reasons = ["upper_word_share > 0.5", "mean_word_length <= 9", None, "too short"]
    assert row_counts(
        with_quality(make_df(spark, rows), rules), "doc_id", "rejected_by"
    ) == Counter(enumerate(reasons, 1))


def test_learned_rules_classify_unlabelled_documents(spark):
    # Simulate low-quality text: a quarter of the documents are uppercase and a quarter are pipe-delimited menus.
    transforms = [str.upper, lambda text: text.replace(" ", " | "), str, str]
    rows = [(i, transforms[i % 4](random_text(i, 30 + i))) for i in range(160)]
    labels = [(i, int(i % 4 > 1)) for i in range(100)] + [
        (2, 0),
        (3, 1),
        (None, 0),
        (102, None),
    ]
    docs_df = make_df(spark, rows + edge_case_documents())
    rules = learn_quality_rules(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=90
    )
    classified_df = with_quality(docs_df, rules).filter("doc_id < 160")
    assert row_counts(classified_df, "doc_id", "kept") == Counter(
        (i, i % 4 > 1) for i in range(160)
    )


def test_handles_empty_documents_or_labels(spark):
    assert (
        learn_quality_rules(make_df(spark, []), make_df(spark, [(1, 0)], LABELS_SCHEMA))
        == []
    )
    assert (
        learn_quality_rules(
            make_df(spark, [(1, random_text(1, 30))]), make_df(spark, [], LABELS_SCHEMA)
        )
        == []
    )
    assert with_quality(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(10))
def test_best_condition_maximizes_foil_gain_over_all_thresholds(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 80) / 4 for name in "abc"}
    targets = rng.random(80) < 0.3

    def compute_gain(condition):
        covered = targets[condition.holds(features)]
        return (
            covered.sum() * np.log2(covered.mean() / targets.mean())
            if covered.any()
            else 0
        )

    candidates = [
        Condition(name, above, threshold)
        for name in features
        for above in (False, True)
        for threshold in features[name]
    ]
    assert compute_gain(
        _find_best_condition(features, targets, np.arange(80))
    ) == pytest.approx(max(map(compute_gain, candidates)))
