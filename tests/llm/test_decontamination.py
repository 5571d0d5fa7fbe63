from collections import Counter
from itertools import combinations

import pytest

from rollgap.llm import decontamination
from rollgap.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    row_counts,
    replace_words,
    make_df,
    edge_case_documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(doc_words, item_words):
    """Return the span of matching words across all aligned windows with at most 2 mismatches per 13 words, or None."""
    window_size = min(len(item_words), 13)
    matched_positions = []
    for i in range(len(doc_words) - window_size + 1):
        for j in range(len(item_words) - window_size + 1):
            matches = [
                i + offset
                for offset in range(window_size)
                if doc_words[i + offset] == item_words[j + offset]
            ]
            matched_positions += (
                matches if 13 * (window_size - len(matches)) <= 2 * window_size else []
            )
    return (
        (min(matched_positions), max(matched_positions) + 1)
        if matched_positions
        else None
    )


@pytest.mark.parametrize("crowded_from", [16, 1, 0])
def test_overlaps_match_brute_force_with_many_near_misses(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(decontamination, "_CROWDED_SEED", crowded_from)
    rows = [(i, random_text(i, 30, n_distinct=2)) for i in range(60)] + [
        (60, random_text(-106, 5, 2))
    ]
    items = [(i, random_text(-i, 14, n_distinct=2)) for i in range(1, 9)]
    items += [
        (100 + size, random_text(-100 - size, size, n_distinct=2)) for size in range(14)
    ] + [(99, items[0][1])]
    pairs = (
        (doc_id, item_id, reference_overlap(text.split(), item.split()))
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = [(doc_id, item_id, *span) for doc_id, item_id, span in pairs if span]
    assert 50 < sum(item_id < 9 for _, item_id, *_ in expected) < 400
    docs_df = make_df(spark, rows)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    n_items = Counter(row[0] for row in expected)
    assert row_counts(find_benchmark_overlaps(docs_df, benchmark_df)) == Counter(
        expected
    )
    assert row_counts(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items"
    ) == Counter((doc_id, n_items[doc_id]) for doc_id, _ in rows)


@pytest.mark.parametrize("shared_words", [7, 13])
def test_shared_instruction_does_not_cause_join_explosion(spark, shared_words):
    instruction = random_text("instruction", shared_words)
    match_counts = []
    for n in (100, 200):
        items = [(i, f"{instruction} {random_text(i, 8)}") for i in range(n)]
        rows = [
            (i, f"{random_text(n + i, 9)} {instruction} {random_text(2 * n + i, 9)}")
            for i in range(1, n)
        ]
        docs_df = make_df(spark, [*rows, (0, replace_words(items[5][1], 8, 11))])
        benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
        match_counts.append(
            decontamination._find_seed_matches(docs_df, benchmark_df, SpacedSeeds())[
                0
            ].count()
        )
    assert match_counts[1] < 2.2 * match_counts[0]
    expected = {(200,): 200} if shared_words == 13 else {(0,): 199, (1,): 1}
    assert row_counts(flag_contaminated(docs_df, benchmark_df), "n_items") == expected


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = random_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (i, f"before {replace_words(item, *positions)} after")
        for i, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contaminated(
        make_df(spark, rows), make_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert row_counts(flagged_df, "doc_id", "contaminated") == Counter(
        (i, len(positions) == 2) for i, positions in enumerate(substitutions)
    )


def test_handles_short_items_text_normalization_and_edge_cases(spark):
    nine_words = "Wie groß ist die Summe aus zwei und drei?"
    seven_words = "what is the capital of this country"
    items = [
        (1, nine_words),
        (1, nine_words),
        (2, seven_words),
        (None, random_text("no id", 20)),
        (4, None),
        (5, ""),
        (6, random_text("a", 15)),
    ]
    contaminated_rows = [
        (1, '{"q":"WIE GROSS ist „die“ Summe,\naus ｚｗｅｉ und drei"}'),
        (None, random_text("no id", 40)),
    ]
    contaminated_rows += [(2, seven_words), (3, nine_words.replace("zwei", "vier"))]
    rows = [
        contaminated_rows[0],
        *contaminated_rows[2:],
        (4, replace_words(nine_words, 1, 5)),
        *edge_case_documents(),
    ]
    flagged_df = flag_contaminated(
        make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    expected_flags = [
        row in contaminated_rows or row[1] == random_text("a", 40) for row in rows
    ]
    assert row_counts(flagged_df) == Counter(
        (doc_id, flag, int(flag)) for (doc_id, _), flag in zip(rows, expected_flags)
    )


def test_empty_tables(spark):
    rows = [(1, random_text(1, 30))]
    assert flag_contaminated(
        make_df(spark, rows), make_df(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, False, 0)]
    assert (
        flag_contaminated(
            make_df(spark, []), make_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))
