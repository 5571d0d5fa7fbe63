"""A small neural network that predicts a masked word from its left and right context.

Words use hash embeddings: each is the sum of a few rows of a shared table (Svenstrup, Hansen and Winther, 2017). The
context embeddings are projected by position-specific matrices and summed into a ``tanh`` hidden layer. The center of
the window is never an input, so a single pass predicts every word of a text as if it were the only one masked.

The output is a hierarchical softmax (Morin and Bengio, 2005) over a tree in which each word maps to a leaf. At each
internal node, a branch's unnormalized probability is its corpus prior times a factor computed from the hidden layer.
Below the second level, all nodes of a level share their output weights. Leaf probabilities sum to 1 in any context,
and an untrained network predicts the priors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import log, prod
from operator import iadd
from typing import NamedTuple

import numpy as np

N_SYMBOLS = 1 << 13

# Every tree level branches eight ways. N_LIMBS counts the subtrees at depth 2; the first half have a single leaf each.
BRANCHING_FACTORS = (8,) * 7
N_LEAVES = prod(BRANCHING_FACTORS)
N_LIMBS = prod(BRANCHING_FACTORS[:2])

_N_OUTPUTS = N_LIMBS + sum(BRANCHING_FACTORS[1:])
_MAX_LOGIT = 60
_FLOAT32_TINY = np.finfo(np.float32).tiny


def _ancestor_at_depth(leaves: np.ndarray, depth: int) -> np.ndarray:
    """Return the index of each leaf's ancestor at the given depth."""
    return leaves >> 3 * (len(BRANCHING_FACTORS) - depth)


def rough_exp(scores: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` to within 3% via a float's exponent bits (Schraudolph, 1999). Good enough for gradients."""
    scores *= 2**23 / log(2)
    scores += (127 - 0.043) * 2**23
    return scores.astype(np.int32).view(np.float32)


def compute_branch_probabilities(leaf_counts: np.ndarray) -> list[np.ndarray]:
    """Return one array per tree level, with a row per node holding its branches' normalized leaf counts."""
    levels, counts = [], leaf_counts
    for n_branches in reversed(BRANCHING_FACTORS):
        branch_counts = counts.reshape(-1, n_branches)
        counts = branch_counts.sum(axis=1)
        levels.append(
            (branch_counts / np.where(counts > 0, counts, 1)[:, None]).astype(
                np.float32
            )
        )
    return levels[::-1]


class TokenBatch(NamedTuple):
    """Consecutive token positions, each with a column of embedding indices, a target leaf and a word flag.

    A position without a word marks a text boundary. The first and last ``radius`` positions are used only as context.
    """

    symbols: np.ndarray
    leaves: np.ndarray
    is_word: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network with ``radius`` context words per side and ``width`` hidden units.

    All ``weights`` are stored in one flat array so that they can be averaged.
    """

    radius: int
    width: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, radius: int, width: int) -> WindowNetwork:
        """Create a network that ignores context. Projections are initialized orthogonally so no position dominates."""
        if width % 2:
            raise ValueError("width must be even")
        rng = np.random.default_rng(0)
        projections, _ = np.linalg.qr(rng.normal(size=(2 * radius, width, width)))
        blocks = [
            np.zeros((N_SYMBOLS, width)),
            *projections,
            rng.normal(0, width**-0.5, (_N_OUTPUTS, width)),
        ]
        return cls(radius, width, np.concatenate(blocks).ravel().astype(np.float32))

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embeddings, the per-position projections (left to right) and the output weights (root first)."""
        rows = self.weights.reshape(-1, self.width)
        embeddings, projections, output = np.split(rows, [N_SYMBOLS, -_N_OUTPUTS])
        return embeddings, projections.reshape(-1, self.width, self.width), output

    def log_probabilities(
        self, batch: TokenBatch, priors: list[np.ndarray]
    ) -> np.ndarray:
        """Return the natural log-probability of each target leaf, or 0 at positions without a word."""
        order, leaves, _, hidden = self._hidden(batch)
        probs = np.ones(len(order))
        log_probs = np.zeros(len(batch.leaves) - 2 * self.radius)
        for _, words, odds, totals, targets in self._forks(
            hidden, leaves, priors, lambda x: np.exp(x, out=x)
        ):
            probs[words] *= np.maximum(
                odds.ravel().take(targets) / totals, _FLOAT32_TINY
            ).prod(axis=0, dtype=float)
        log_probs[order] = np.log(probs)
        return log_probs

    def slopes(
        self, batch: TokenBatch, priors: list[np.ndarray], exp: Callable = np.exp
    ) -> np.ndarray:
        """Return the gradient of the batch's total negative log-likelihood, in the same layout as ``weights``."""
        (_, projections, output), (order, leaves, inputs, hidden) = (
            self.layers(),
            self._hidden(batch),
        )
        grads = replace(self, weights=np.zeros_like(self.weights))
        grad_hidden = np.zeros_like(hidden)
        grad_embeddings, grad_projections, grad_output = grads.layers()
        for rows, words, odds, totals, targets in self._forks(
            hidden, leaves, priors, exp
        ):
            odds *= (1 / totals)[:, None]
            odds.ravel()[targets] -= 1
            grad_logits = odds.reshape(len(output[rows]), -1)
            grad_output[rows] = grad_logits @ hidden[words]
            grad_hidden[words] += grad_logits.T @ output[rows]

        grad_preactivation = np.zeros_like(inputs[2 * self.radius :])
        grad_inputs = np.zeros_like(inputs)
        grad_preactivation[order] = grad_hidden * (1 - hidden * hidden)
        for position, window in enumerate(self._windows(batch)):
            grad_projections[position] = grad_preactivation.T @ inputs[window]
            grad_inputs[window] += grad_preactivation @ projections[position]
        # View the gradients as complex numbers so that each scatter-add updates two units at once.
        sums, pairs = (
            grad.view(f"c{2 * grad.itemsize}")
            for grad in (grad_embeddings, grad_inputs)
        )
        for symbols in batch.symbols:
            for pair_idx in range(pairs.shape[1]):
                np.add.at(sums[:, pair_idx], symbols, pairs[:, pair_idx])
        return grads.weights

    def _windows(self, batch: TokenBatch) -> list[slice]:
        n_predicted = len(batch.leaves) - 2 * self.radius
        return [
            slice(start, start + n_predicted)
            for start in range(2 * self.radius + 1)
            if start != self.radius
        ]

    def _hidden(self, batch: TokenBatch) -> tuple[np.ndarray, ...]:
        """Return word positions sorted by root branch, their leaves, all input embeddings and hidden activations."""
        embeddings, projections, _ = self.layers()
        positions = np.flatnonzero(batch.is_word[self.radius : -self.radius])
        leaves = batch.leaves[self.radius :]
        order = positions[
            np.argsort(
                _ancestor_at_depth(leaves[positions], 1).astype(np.int8), kind="stable"
            )
        ]
        inputs = embeddings.take(batch.symbols, axis=0).sum(axis=0)
        summed = reduce(
            iadd,
            (
                inputs[window] @ matrix.T
                for matrix, window in zip(projections, self._windows(batch))
            ),
        )
        return order, leaves[order], inputs, np.tanh(summed.take(order, axis=0))

    def _forks(
        self,
        hidden: np.ndarray,
        leaves: np.ndarray,
        priors: list[np.ndarray],
        exp: Callable,
    ) -> Iterator:
        """Yield the softmax terms for each group of tree nodes.

        Each item holds the slice of output weight rows, the slice of words routed through them, the unnormalized
        probabilities indexed by (level, branch, word), their sums over branches, and the targets' flat indices.
        """
        output = self.layers()[2]
        may_overflow = np.abs(output).sum(axis=1).max() > _MAX_LOGIT
        starts = _ancestor_at_depth(leaves, 1).searchsorted(range(9))
        second_level = [
            ([1], slice(8 + 8 * node, 16 + 8 * node), slice(*starts[node : node + 2]))
            for node in range(8)
        ]
        deeper_levels = (
            range(2, len(BRANCHING_FACTORS)),
            slice(8 + N_LIMBS, None),
            slice(starts[4], None),
        )
        for levels, rows, words in [
            ([0], slice(8), slice(None)),
            *second_level,
            deeper_levels,
        ]:
            scores, labels = output[rows] @ hidden[words].T, leaves[words]
            odds = exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT) if may_overflow else scores)
            odds = odds.reshape(len(levels), 8, -1)
            for level, level_odds in zip(levels, odds):
                level_odds *= (
                    priors[level]
                    .take(
                        _ancestor_at_depth(labels if level > 1 else labels[:1], level),
                        axis=0,
                    )
                    .T
                )
            targets = np.array(
                [
                    8 * i + (_ancestor_at_depth(labels, level + 1) & 7)
                    for i, level in enumerate(levels)
                ]
            )
            yield rows, words, odds, np.maximum(
                odds.sum(axis=1), _FLOAT32_TINY
            ), targets * len(labels) + np.arange(len(labels))
