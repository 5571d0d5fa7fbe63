"""Tests for conversation repair. All conversations are synthetic."""

import heapq
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from rollgap.llm.conversation_repair import (
    FAULTS,
    audit_repairs,
    plan_repairs,
    apply_repairs,
)
from rollgap.llm.turn_edits import EditCosts, TransitionBuilder, Transition
from tests.llm.corpus import row_counts, digest, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERT_COSTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
SPEAKERS = ("user", "assistant")


def brute_force_search(turns, costs):
    """Search all edits of (role, text, fault) turns and return the optimal cost, edit script and repaired lines."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, pos, initials, lines = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, lines
        options = [(costs.insert, "I", role, "") for role in SPEAKERS]
        for role, text, fault in turns[pos : pos + 1]:
            heapq.heappush(
                heap, (cost + costs.delete, edit_script + "D", pos + 1, initials, lines)
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                options += [
                    (penalty, "K", role, text),
                    *(
                        (penalty + costs.rerole, "R", new_role, text)
                        for new_role in SPEAKERS
                    ),
                ]
        for edit_cost, edit, role, text in options:
            next_state = pos + (edit != "I"), initials + (role[:1] or "?")
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    *next_state,
                    (*lines, (role, text)),
                ),
            )


def reference_repair(rows, costs=EditCosts()):
    """Return the audit metrics and repaired lines for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    messages = [row[2:] for row in rows]
    turns = []
    for i, (role, text) in enumerate(messages):
        visible_chars = re.findall(r"[^\x20\x09-\x0d]", text)
        fault_flags = (
            not visible_chars,
            (role, text) in messages[:i],
            visible_chars and visible_chars[-1] not in ".!?",
        )
        turns.append(
            (
                role,
                text,
                next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None),
            )
        )
    cost, edit_script, lines = brute_force_search(turns, costs)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(messages)
    )
    fault_counts = [sum(turn[2] == fault for turn in turns) for fault in FAULTS]
    return (
        n_gaps,
        *fault_counts,
        n_illegal,
        cost,
        edit_script,
        digest("\n".join(map(":".join, lines))),
    ), lines


def reference_edits(symbols, costs):
    return brute_force_search(
        [(initial, "", fault) for initial, fault in symbols], costs
    )[1]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), CHEAP_INSERT_COSTS, EditCosts(0, 0, 1, 0), EditCosts(9, 9, 1, 0)],
)
def test_edits_minimize_cost_and_break_ties_lexicographically(costs):
    builder = TransitionBuilder(costs)
    rng = random.Random(1)
    alphabet = [
        ("s", None),
        ("u", None),
        ("a", None),
        ("", None),
        ("u", "truncated"),
        ("a", "blank"),
    ]
    short_cases = [
        symbols for length in range(5) for symbols in product(alphabet, repeat=length)
    ]
    run_cases = [
        [
            symbol
            for symbol in rng.choices(alphabet, k=6)
            for _ in range(rng.randint(1, 21))
        ]
        for _ in range(60)
    ]
    for symbols in short_cases + run_cases:
        assert builder.edits(symbols) == reference_edits(symbols, costs)


def test_transition_compositions_are_logarithmic_in_run_length(monkeypatch):
    calls, original_then = [], Transition.then
    monkeypatch.setattr(
        Transition, "then", lambda *args: calls.append(1) or original_then(*args)
    )
    assert (
        TransitionBuilder(EditCosts()).edits([("u", None)] * 100_001)
        == "D" + "KR" * 50_000
    )
    assert len(calls) < 30


def random_turns(seed, n_turns):
    rng = random.Random(seed)
    roles = [*SPEAKERS * 4, "system", "tool", "agent", "", None]
    texts = [None, "", " \t\x0b", "Yes.", "No!\r\n", "and so", "Why? ", "é😀?"]
    for turn in range(n_turns):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Line {turn}."
        yield rng.choice([turn] * 6 + [turn + 1, 3 * turn, None]), rng.choice(
            roles
        ), text


@pytest.mark.parametrize(
    "costs, page_turns", [(EditCosts(), 256), (EditCosts(), 7), (CHEAP_INSERT_COSTS, 4)]
)
def test_single_and_multi_page_edge_cases_match_reference(spark, costs, page_turns):
    conversations = {i: list(random_turns(i, 1 + i % 12)) for i in range(60)}
    conversations[None] = list(random_turns("no id", 9))
    conversations[-1] = list(random_turns("crowded", 200))
    conversations[-2] = [(0, "user", "Again.")] * 30 + [
        (1, "assistant", "long " * 200_000 + ".")
    ]
    conversations[-3] = [(None, None, None)] * 2
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS conversation", "2 AS steps", "3 AS repeated"
    )
    expected = {
        conv_id: reference_repair(turns, costs)
        for conv_id, turns in conversations.items()
    }

    repairs_df = plan_repairs(turns_df, costs, page_turns)
    assert row_counts(audit_repairs(repairs_df)) == Counter(
        (conv_id, *metrics) for conv_id, (metrics, _) in expected.items()
    )
    assert row_counts(apply_repairs(repairs_df)) == Counter(
        (conv_id, turn, *line)
        for conv_id, (_, lines) in expected.items()
        for turn, line in enumerate(lines)
    )
    assert (
        repairs_df.selectExpr(
            "max(size(filter(steps, step -> step.edit != 'I')))"
        ).first()[0]
        <= page_turns
    )


def test_conversations_without_turns(spark):
    empty_repairs_df = plan_repairs(make_df(spark, [], TURNS_SCHEMA))
    assert (
        audit_repairs(empty_repairs_df).collect()
        == apply_repairs(empty_repairs_df).collect()
        == []
    )
    audit_df = audit_repairs(
        empty_repairs_df, expected=make_df(spark, [(4,), (4,), (None,)], "conv_id long")
    )
    assert row_counts(audit_df) == Counter(
        (conv_id, 0, 0, 0, 0, 0, 0, "", digest("")) for conv_id in (4, None)
    )
