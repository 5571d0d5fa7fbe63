import random
from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise, product

import pyarrow as pa
import pytest

from rollgap.llm import periodic_runs
from rollgap.llm.periodic_runs import find_runs, with_periodic_runs
from rollgap.llm.queries import periodic_run_digests
from rollgap.llm.re_pair import Grammar
from rollgap.llm.words import TokenizedTexts
from tests.llm.corpus import (
    row_counts,
    digest,
    make_df,
    edge_case_documents,
    random_text,
    split_words,
)


def plain_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for all runs by checking every period at every position."""
    periods = {}
    for period in range(len(words) // min_repeats, 0, -1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_words, min_repeats * period):
                periods[start, n + period] = period
            start += n
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(doc_id, words):
    runs = plain_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    max_exponent_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    run_stats = (
        (*max_exponent_run, 1000 * max_exponent_run[1] // max_exponent_run[2])
        if max_exponent_run
        else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        digest(serialized_runs),
        digest(collapsed_text),
    )


def find_runs_per_text(texts, *limits):
    words = TokenizedTexts.of(pa.array(map(" ".join, texts)))
    runs_per_text = [[] for _ in texts]
    text_indices = words.owners()
    for period, start, end in find_runs(words, *limits).T:
        runs_per_text[text_indices[start]].append(
            (start - words.bounds[text_indices[start]], end - start, period)
        )
    return runs_per_text


def random_nested_repeats(rng, depth=3):
    """Generate a random string of nested repeats, some of which are truncated."""
    if not depth:
        return "".join(rng.choices("abc", k=rng.randint(1, 3)))
    parts = [
        random_nested_repeats(rng, rng.randrange(depth)) * rng.randint(1, 6)
        for _ in range(rng.randint(1, 3))
    ]
    return "".join(
        part[: rng.randint(1, len(part))] if rng.random() < 0.4 else part
        for part in parts
    )


def test_runs_match_brute_force_on_all_short_binary_texts():
    texts = [text for length in range(13) for text in product("ab", repeat=length)]
    assert find_runs_per_text(texts) == list(map(plain_runs, texts))


@pytest.mark.parametrize("limits", [(4, 6), (4, 1), (5, 14)])
def test_nested_and_overlapping_runs(limits, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_BLOCK_WORDS", 3000)
    texts = [random_nested_repeats(random.Random(seed)) for seed in range(600)]
    assert find_runs_per_text(texts, *limits) == [
        plain_runs(text, *limits) for text in texts
    ]


def test_handles_many_tandem_repeats_and_fingerprint_collisions():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(8192))
    texts = [
        fibonacci,
        fibonacci * 4,
        fibonacci.replace("a", "aaab"),
        thue_morse,
        thue_morse[:1024] * 5,
    ]
    assert find_runs_per_text(texts) == list(map(plain_runs, texts))


def test_disabling_fingerprint_filter_does_not_change_results(monkeypatch):
    monkeypatch.setattr(
        periodic_runs._PeriodIndex,
        "may_be_square",
        lambda self, starts, periods: periods > 0,
    )
    texts = [random_nested_repeats(random.Random(seed)) for seed in range(200)]
    assert find_runs_per_text(texts) == list(map(plain_runs, texts))


@pytest.mark.parametrize("seed", range(40))
def test_grammar_is_consistent_with_sequential_re_pair(seed):
    text = random_nested_repeats(random.Random(seed))
    grammar = Grammar(TokenizedTexts.of(pa.array([" ".join(text)])))
    grammar.re_pair(grammar.repeated_cuts())
    tree = grammar.derivation()
    symbol_by_span = {(i, i + 1): letter for i, letter in enumerate(text)}
    rules = {}
    for rule, start, split, end in zip(tree.rules, tree.starts, tree.cuts, tree.ends):
        symbol_by_span[start, end] = rules[
            symbol_by_span[start, split] + symbol_by_span[split, end]
        ] = chr(0x100 + rule)

    def get_most_frequent_pairs():
        counts = {pair: text.count(pair) for pair in map("".join, pairwise(text))}
        return [
            pair for pair, count in counts.items() if count == max(2, *counts.values())
        ]

    while pairs := get_most_frequent_pairs():
        pair = min(rules.keys() & pairs, key=rules.get)
        text = text.replace(pair, rules.pop(pair))
    assert not rules


def test_long_periodic_run_compresses_to_few_rules():
    grammar = Grammar(TokenizedTexts.of(pa.array(["to be or not " * 50_000])))
    grammar.re_pair(grammar.repeated_cuts())
    assert grammar.derivation().rules.max() < 25


def test_finds_and_collapses_runs_in_edge_cases(spark):
    periodic_row = (1, f"well\t{(random_text(1, 7000) + ' ') * 9}\nthen " + "é 😀 " * 4)
    rows = [periodic_row, *edge_case_documents()]
    expected_runs = {1: [(1, 63_000, 7000), (63_002, 8, 2)], 9007: [(0, 5000, 1)]}
    expected_collapsed = {1: f"well {random_text(1, 7000)} then é 😀", 9007: "ha"}
    result_rows = with_periodic_runs(
        make_df(spark, rows).selectExpr("*", "0 AS runs", "0 AS collapsed")
    ).collect()
    assert Counter((row.doc_id, row.text, row.key) for row in result_rows) == Counter(
        (*row, "clash") for row in rows
    )
    for row in result_rows:
        assert row.runs == expected_runs.get(row.doc_id, [])
        assert row.collapsed == expected_collapsed.get(
            row.doc_id, " ".join(split_words(row.text))
        )
    assert with_periodic_runs(make_df(spark, [])).collect() == []
    assert row_counts(with_periodic_runs(make_df(spark, [(1, None)])), "collapsed") == {
        ("",): 1
    }


def test_digests_match_reference_including_max_exponent_ties(spark):
    texts = [
        "",
        "abcabc",
        "abababababab" + "cccccc",
        *(random_nested_repeats(random.Random(seed)) for seed in range(50)),
    ]
    digests_df = periodic_run_digests(
        make_df(spark, list(enumerate(map(" ".join, texts)))).selectExpr(
            "*", "1 AS best", "2 AS run"
        )
    )
    assert row_counts(digests_df) == Counter(
        reference_digests(*row) for row in enumerate(texts)
    )
