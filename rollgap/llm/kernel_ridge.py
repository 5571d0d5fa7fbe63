"""Binary classifier for vectors: ridge regression on random Fourier features, followed by isotonic calibration.

The inner product of two feature vectors approximates a Gaussian kernel (Rahimi and Recht, 2007), so a linear model on
these features can learn nonlinear decision boundaries. Fitting needs only the normal equations, which each task
accumulates over its own partition. All examples are used, and each task's output size is bounded by the parameters.

The equations are accumulated per fold, which gives each fold's cross-validation fit and held-out error without another
pass over the data. Those errors select the penalty, and the calibration is fitted on the out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from rollgap.runtime import materialize

N_FEATURES = 256
N_FOLDS = 5
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

# Approximate minimum number of rows per task, so that a task's normal equations are smaller than its input.
_EXAMPLES_PER_TASK = 100_000
_BLOCK_ROWS = 4096

# The regression targets are 0 and 1. For calibration, scores are clipped to this range and rounded to three decimals.
_SCORE_LIMITS = (-1.0, 2.0)


def _iter_matrix_blocks(vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Split equal-length vectors into small blocks, yielding each block's row slice and matrix."""
    for start in range(0, len(vectors), _BLOCK_ROWS):
        row_slice = slice(start, start + _BLOCK_ROWS)
        yield row_slice, vectors[row_slice].flatten().to_numpy().reshape(
            len(vectors[row_slice]), -1
        )


@dataclass(frozen=True)
class FourierFeatures:
    """Maps vectors, clipped to ``low`` and ``high``, to the sines and cosines of random projections."""

    frequencies: np.ndarray
    low: np.ndarray | float = -np.inf
    high: np.ndarray | float = np.inf

    @classmethod
    def draw(
        cls,
        bandwidths: np.ndarray,
        n_features: int,
        seed: int,
        *clip_bounds: np.ndarray,
    ) -> FourierFeatures:
        """Sample random features that approximate the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None], *clip_bounds)

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        projections = np.clip(vectors, self.low, self.high) @ self.frequencies
        return np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )


@dataclass(frozen=True)
class KernelClassifier:
    """Ridge ``weights`` over ``features``, with a monotonic calibration curve from ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, vector: Column | str) -> Column:
        """Return the calibrated probability that each vector belongs to the positive class."""

        @arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            scores = np.empty(len(vectors))
            for row_slice, block in _iter_matrix_blocks(vectors):
                scores[row_slice] = self.features(block) @ self.weights
            return pa.array(np.interp(scores, self.scores, self.probabilities))

        return predict_probability(vector)


def normal_equations(
    examples: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Sum ``z zᵀ`` per ``fold``, where ``z`` is the features of ``vector`` with ``label`` appended."""
    size = len(features) + 1
    upper_triangle = (slice(None), *np.triu_indices(size))

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_folds, size, size))
        for batch in batches:
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for row_slice, block in _iter_matrix_blocks(batch["vector"]):
                augmented = np.column_stack([features(block), labels[row_slice]])
                for fold in range(n_folds):
                    fold_rows = augmented[folds[row_slice] == fold]
                    gram[fold] += fold_rows.T @ fold_rows
        entries = gram[upper_triangle].ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(entries), "part": entries[entries != 0]}
        )

    totals = (
        examples.mapInArrow(accumulate_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    entries = np.zeros(n_folds * len(upper_triangle[1]))
    gram = np.zeros((n_folds, size, size))
    entries[totals[0].to_numpy()] = totals[1].to_numpy()
    gram[upper_triangle] = gram.transpose(0, 2, 1)[upper_triangle] = entries.reshape(
        n_folds, -1
    )
    return gram


def solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights that minimize the squared error plus ``penalty`` times their squared L2 norm."""
    return np.linalg.solve(
        equations[:-1, :-1] + penalty * np.eye(len(equations) - 1), equations[:-1, -1]
    )


def _cross_validate(equations: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Return the total held-out squared error and, for each fold, the weights fitted on the other folds."""
    weights = np.array(
        [
            solve_ridge(train_equations, penalty)
            for train_equations in equations.sum(axis=0) - equations
        ]
    )
    residual_coeffs = np.pad(weights, ((0, 0), (0, 1)), constant_values=-1)
    return (
        np.einsum("fi,fij,fj->", residual_coeffs, equations, residual_coeffs),
        weights,
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending ``scores`` and their best-fit non-decreasing positive rates (pool adjacent violators)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([n_positive, counts, np.ones(len(scores))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, n_scores = np.transpose(pools)
    return scores, np.repeat(pooled_positives / pooled_counts, n_scores.astype(int))


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    @arrow_udf("double")
    def score_out_of_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.empty(len(vectors))
        for row_slice, block in _iter_matrix_blocks(vectors):
            scores[row_slice] = (
                features(block) * fold_weights[folds[row_slice].to_numpy()]
            ).sum(axis=1)
        return pa.array(scores.clip(*_SCORE_LIMITS).round(3))

    scored_df = examples.select(
        score_out_of_fold("vector", "fold").alias("score"), "label"
    )
    histogram = (
        scored_df.groupBy("score")
        .agg(count("*"), F.sum("label"))
        .toArrow()
        .sort_by("score")
    )
    return fit_isotonic_curve(*(column.to_numpy() for column in histogram.columns))


def fit_classifier(
    examples: DataFrame,
    n_features: int = N_FEATURES,
    penalties: Sequence[float] = PENALTIES,
    seed: int = 0,
) -> KernelClassifier | None:
    """Fit a classifier that predicts the boolean ``label`` from ``vector``, or return None if there are no rows.

    Vectors must be finite and of equal length. The kernel's exponent is the mean squared difference between two vectors
    after standardizing each dimension. Identical vectors are assigned to the same fold, so duplicates cannot leak
    between training and validation.
    """
    fold_col = pmod(xxhash64("vector"), lit(N_FOLDS)).alias("fold")
    examples = materialize(
        examples.select("vector", col("label").cast("double").alias("label"), fold_col)
    )
    by_dimension = examples.select(posexplode("vector")).groupBy("pos")
    stats = (
        by_dimension.agg(count("*"), stddev_pop("col"), F.min("col"), F.max("col"))
        .toArrow()
        .sort_by("pos")
    )
    if not stats.num_rows:
        return None
    _, counts, stddevs, low, high = (column.to_numpy() for column in stats.columns)
    bandwidths = np.where(low < high, stddevs, 1) * np.sqrt(len(stddevs) / 2)
    features = FourierFeatures.draw(bandwidths, n_features, seed, low, high)

    equations = normal_equations(
        examples.coalesce(1 + int(counts[0]) // _EXAMPLES_PER_TASK), features, N_FOLDS
    )
    cv_results = {penalty: _cross_validate(equations, penalty) for penalty in penalties}
    best_penalty = min(cv_results, key=lambda penalty: cv_results[penalty][0])
    weights = solve_ridge(equations.sum(axis=0), best_penalty)
    return KernelClassifier(
        features, weights, *_calibrate(examples, features, cv_results[best_penalty][1])
    )
