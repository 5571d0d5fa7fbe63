"""A bounding volume hierarchy for batched queries, used to index both the sites in a tile and the tiles themselves."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The bounding box of a set of sites, their total weight and minimum core distance, and one representative site.
BOX_DTYPE = np.dtype(
    [
        (name, "f8")
        for name in ("x0", "y0", "x1", "y1", "weight", "least_core", "x", "y", "core")
    ]
)

_MERGE_UFUNCS = {
    "x0": np.minimum,
    "y0": np.minimum,
    "x1": np.maximum,
    "y1": np.maximum,
    "weight": np.add,
    "least_core": np.minimum,
}

# Maps (query, box) pairs to a lower bound on the cost of anything in the box and an upper bound on the result's cost.
AssessFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def kd_order(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a permutation in which every aligned block of 2, 4, 8, ... points is a cell of a k-d tree."""
    order = np.arange(len(x))
    for power in range((len(x) - 1).bit_length(), 1, -1):
        starts, block = np.arange(0, len(x), 1 << power), np.arange(len(x)) >> power
        width, height = (
            np.maximum.reduceat(v, starts) - np.minimum.reduceat(v, starts)
            for v in (x[order], y[order])
        )
        order = order[
            np.lexsort((np.where((width >= height)[block], x[order], y[order]), block))
        ]
    return order


def site_boxes(sites: np.ndarray) -> np.ndarray:
    """Return a zero-area bounding box for each site."""
    boxes = np.empty(len(sites), BOX_DTYPE)
    for box_field, site_field in zip(
        BOX_DTYPE.names, ("x", "y", "x", "y", "weight", "core", "x", "y", "core")
    ):
        boxes[box_field] = sites[site_field]
    return boxes


def merge_boxes(boxes: np.ndarray, group_size: int) -> np.ndarray:
    """Merge each group of ``group_size`` consecutive boxes into one."""
    starts = np.arange(0, len(boxes), group_size)
    merged = boxes.take(starts)
    for name, ufunc in _MERGE_UFUNCS.items():
        merged[name] = ufunc.reduceat(boxes[name], starts)
    return merged


class BoxTree:
    """A binary tree over boxes that are already in ``kd_order``."""

    def __init__(self, boxes: np.ndarray):
        self._levels = [boxes]
        while len(self._levels[0]) > 1:
            self._levels.insert(0, merge_boxes(self._levels[0], 2))

    def search(
        self, bounds_fn: AssessFn, queries: np.ndarray, bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, box) indices that survive pruning, sorted by query. ``bound`` is tightened in place."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.intp)
        for level in self._levels:
            query_idx = query_idx.repeat(2)
            node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
            exists = node_idx < len(level)
            query_idx = query_idx[exists]
            node_idx = node_idx[exists]
            lower_bound, upper_bound = bounds_fn(
                queries.take(query_idx), level.take(node_idx)
            )
            np.minimum.at(bound, query_idx, upper_bound)
            is_candidate = (lower_bound <= bound[query_idx]) & (lower_bound < np.inf)
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
        return query_idx, node_idx
