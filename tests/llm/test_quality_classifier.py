"""Tests for the quality classifier. All low-quality documents are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollgap.llm.kernel_ridge import (
    FourierFeatures,
    fit_classifier,
    fit_isotonic_curve,
    normal_equations,
    solve_ridge,
)
from rollgap.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_score,
    with_statistics,
)
from tests.llm.corpus import (
    row_counts,
    make_df,
    edge_case_documents,
    random_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_examples_df(spark, vectors, labels, n_partitions=3, **extra_columns):
    table = pa.table({"vector": vectors.tolist(), "label": labels, **extra_columns})
    return spark.createDataFrame(table).repartition(n_partitions)


def test_fourier_features_approximate_gaussian_kernel():
    vectors = np.random.default_rng(1).normal(size=(40, 3))
    bandwidths = np.array([0.5, 1.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, 0)(vectors)
    kernel = np.exp(-(((vectors[:, None] - vectors) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_aggregated_normal_equations_match_direct_ridge_fit(spark, n_partitions):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9000, 2))
    labels = rng.random(9000).round()
    folds = rng.integers(3, size=9000)
    feature_map = FourierFeatures.draw(np.ones(2), 16, 0)
    fold_equations = normal_equations(
        make_examples_df(spark, vectors, labels, n_partitions, fold=folds),
        feature_map,
        3,
    )
    for equations, rows in (
        (fold_equations.sum(axis=0), slice(None)),
        (fold_equations[1], folds == 1),
    ):
        augmented_system = np.vstack(
            [feature_map(vectors[rows]), 2 * np.eye(16)]
        ), np.append(labels[rows], np.zeros(16))
        np.testing.assert_allclose(
            solve_ridge(equations, 4.0),
            np.linalg.lstsq(*augmented_system)[0],
            atol=1e-9,
        )


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_calibration_matches_max_min_formula(seed):
    rng = np.random.default_rng(seed)
    scores = np.linspace(0, 1, 25)
    counts = rng.integers(1, 9, 25)
    n_positive = rng.binomial(counts, scores)
    expected = [
        max(
            min(
                n_positive[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    np.testing.assert_allclose(
        np.interp(scores, *fit_isotonic_curve(scores, counts, n_positive)), expected
    )


def test_probabilities_are_calibrated_on_linearly_inseparable_data(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(24_000, 2))
    true_probabilities = 0.05 + 0.9 * np.exp(-((np.hypot(*vectors.T) - 1.3) ** 2) / 0.6)
    labels, vectors = rng.random(
        len(true_probabilities)
    ) < true_probabilities, vectors * [1, 1000]
    test_df = spark.createDataFrame(pa.table({"vector": vectors[20_000:].tolist()}))

    def fit_and_predict(n_partitions):
        classifier = fit_classifier(
            make_examples_df(spark, vectors[:20_000], labels[:20_000], n_partitions)
        )
        return test_df.select(classifier.probability("vector")).toArrow()[0].to_numpy()

    predictions = fit_and_predict(2)
    assert np.abs(predictions - true_probabilities[20_000:]).mean() < 0.03
    np.testing.assert_allclose(predictions, fit_and_predict(16), atol=1e-3)


def test_detects_unlabelled_low_quality_documents_and_handles_edge_cases(spark):
    def make_text(doc_id):
        clean_text = random_text(doc_id, 30 + doc_id % 90)
        return [
            clean_text.replace(" ", " | "),
            clean_text.upper().replace(" ", "!! "),
            clean_text,
            clean_text,
            clean_text,
        ][doc_id % 5]

    rows = [(i, make_text(i)) for i in range(500)] + edge_case_documents()
    labels = [(i, int(i % 5 > 1)) for i in range(400)]
    labels += [(7, 1), (400, 0), (400, 1), (401, None), (None, 0), (9000, 1), (9020, 1)]
    features_df = with_statistics(
        make_df(spark, rows).selectExpr(
            "*", "1 AS statistics", "2 AS quality_score", "3 vector"
        )
    )
    scored_rows = with_quality_score(
        features_df,
        train_quality_classifier(features_df, make_df(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert Counter((row.doc_id, row.text, row.label) for row in scored_rows) == Counter(
        (*row, "clash") for row in rows
    )
    for row in scored_rows:
        assert 0 <= row.quality_score <= bool(split_words(row.text))
        assert row.doc_id not in range(500) or (row.quality_score >= 0.7) == (
            row.doc_id % 5 > 1
        )


def test_handles_empty_or_single_example_training_set(spark):
    def train_and_score(rows, labels):
        features_df = with_statistics(make_df(spark, rows))
        classifier = train_quality_classifier(
            features_df, make_df(spark, labels, LABELS_SCHEMA)
        )
        return dict(
            row_counts(
                with_quality_score(features_df, classifier), "doc_id", "quality_score"
            ).keys()
        )

    rows = [(1, "some words"), (2, "a few more words"), (3, None)]
    assert train_and_score([], [(1, 1)]) == {}
    assert train_and_score(rows, []) == {1: 0.5, 2: 0.5, 3: 0}
    assert train_and_score(rows, [(1, 1)]) == {1: 1, 2: 1, 3: 0}
