"""Helpers for inspecting shuffle columns and write metrics in an executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

without_broadcasts = pytest.mark.parametrize("either_join", ["shuffled"], indirect=True)


class ShuffleStats(NamedTuple):
    columns: set[str]
    n_rows: int
    n_bytes: int


def _iter_shuffles(node) -> Iterator[ShuffleStats]:
    if node.nodeName() == "Exchange":
        write_metrics = (
            node.metrics().apply(f"shuffle{unit}Written").value()
            for unit in ("Records", "Bytes")
        )
        yield ShuffleStats(set(node.schema().fieldNames()), *write_metrics)
    if node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    for i in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(i))


def find_shuffles_with_columns(df: DataFrame, *columns: str) -> list[ShuffleStats]:
    """Execute ``df`` and return stats for the shuffles whose schema includes all the given columns."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return [
        shuffle
        for shuffle in _iter_shuffles(plan)
        if shuffle.columns.issuperset(columns)
    ]
