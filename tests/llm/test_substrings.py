from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollgap.llm import substrings
from rollgap.llm.substrings import remove_repeated_passages
from rollgap.llm.suffix_trees import Windows
from tests.llm.corpus import (
    row_counts,
    replace_words,
    make_df,
    edge_case_documents,
    random_text,
    remove_duplicate_windows,
)

COLUMNS = ("doc_id", "text", "n_words", "n_removed")
PASSAGE = random_text("passage", 60)


def test_matches_reference_with_skewed_prefixes_and_edge_cases(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 20)} {PASSAGE}\n{random_text(-doc_id, 9)}")
        for doc_id in range(10, 300)
    ]
    rows += [
        (doc_id, random_text(doc_id, 120, n_distinct=2)) for doc_id in range(300, 400)
    ]
    rows += [
        (-5, replace_words(PASSAGE, 13, 26, 50)),
        (None, PASSAGE),
        (3, random_text("b", 40)),
        *edge_case_documents(),
    ]
    actual = remove_repeated_passages(make_df(spark, rows), group_windows=1200)
    assert row_counts(actual, *COLUMNS) == Counter(remove_duplicate_windows(rows, 13))


@pytest.mark.parametrize("size, n_receivers", [(3, 2048), (6, 2048), (6, 3)])
def test_custom_window_sizes_and_multiple_groups_per_task(
    spark, monkeypatch, size, n_receivers
):
    monkeypatch.setattr("rollgap.llm.parcels.MOST_RECEIVERS", n_receivers)
    rows = [
        (doc_id, random_text(doc_id, 80, n_distinct=24 // size)) for doc_id in range(40)
    ]
    actual = remove_repeated_passages(make_df(spark, rows), size, group_windows=300)
    assert row_counts(actual, *COLUMNS) == Counter(remove_duplicate_windows(rows, size))


def test_reports_maximal_repeats_and_keeps_short_or_intra_document_repeats(spark):
    short_passage = " ".join(PASSAGE.split()[:12])
    rows = [
        (1, f"{PASSAGE} again {PASSAGE}"),
        (2, f"a b {PASSAGE} c {short_passage}"),
        (3, PASSAGE.upper()),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    assert (actual[1].removed, actual[2].removed, actual[3].removed) == (
        [],
        [(2, 62)],
        [],
    )
    assert actual[2].text == f"a b c {short_passage}"


def test_passage_in_every_document_does_not_skew_groups(spark):
    rows = [(doc_id, f"{PASSAGE} {random_text(doc_id, 30)}") for doc_id in range(3000)]
    plan = substrings._plan_partitioning(make_df(spark, rows), 13, 5000)
    windows = Windows.of(pa.array([text for _, text in rows]), 13)
    prefixes, hot_window_indices = windows.shortest_prefixes(plan.crowded)
    assert len(hot_window_indices) == 3000 * 48
    assert (
        np.bincount(
            (np.delete(prefixes, hot_window_indices) % np.uint64(plan.n_groups)).astype(
                int
            )
        ).max()
        < 5000
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_or_text(spark, rows):
    assert row_counts(
        remove_repeated_passages(make_df(spark, rows)), *COLUMNS
    ) == Counter((i, "", 0, 0) for i, _ in rows)
