"""Tests for building and auditing chat training examples. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from rollgap.llm.chat import (
    audit_examples,
    expand_prefix_targets,
    parse_turns,
    unescape,
)
from tests.llm.corpus import row_counts, digest, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant: ",
    "</turn>",
    "</turn",
    "\n",
    "\\h",
    "\\e",
    ":",
    " ",
    "😀",
    "ok",
]


def edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "a: ###"]
    rows = [
        (
            conv_id,
            turn * 3,
            rng.choice(roles),
            "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(6))),
        )
        for conv_id in (None, *range(-2, 14))
        for turn in range(rng.randint(1, 11))
    ]
    rows += [
        (20, 0, "user", "x" * 500_000),
        (20, 1, "assistant", None),
        (20, None, "assistant", "last"),
    ]
    return [
        *rows,
        (21, 0, "user", "alone"),
        (22, 1, "assistant", "b"),
        *[(22, 1, "assistant", "a")] * 2,
    ]


def group_ordered_turns(rows):
    """Return each conversation's (role, text) pairs in turn order, keyed by conversation id."""
    conversations = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def expected_audits(rows):
    for conv_id, turns in group_ordered_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(transcript), len(target_text), digest(
            target_text
        )


@pytest.mark.parametrize("page_turns", [3, 128])
def test_builds_one_example_per_assistant_turn_with_full_history(spark, page_turns):
    pages = (
        expand_prefix_targets(
            make_df(spark, edge_case_turns(), TURNS_SCHEMA), page_turns=page_turns
        )
        .orderBy("page")
        .collect()
    )
    actual = defaultdict(lambda: [[], ""])
    for page in pages:
        turns = list(parse_turns(page.text))
        assert (
            len(turns)
            == page.text.count("</turn>")
            == page.text.count("###")
            <= page_turns
        )
        actual[page.conv_id, page.n_turns][0] += turns
        actual[page.conv_id, page.n_turns][1] += unescape(
            page.text[page.loss_start : page.loss_end]
        )
    assert actual == {
        (conv_id, i + 1): [turns[: i + 1], text]
        for conv_id, turns in group_ordered_turns(edge_case_turns()).items()
        for i, (role, text) in enumerate(turns)
        if role == "assistant"
    }


@pytest.mark.parametrize("page_turns", [3, 128])
def test_audit_round_trips_all_conversations(spark, page_turns):
    examples_df = expand_prefix_targets(
        make_df(spark, edge_case_turns(), TURNS_SCHEMA),
        keep_tail=True,
        page_turns=page_turns,
    )
    assert row_counts(audit_examples(examples_df).drop("formatted_chars")) == Counter(
        expected_audits(edge_case_turns())
    )


def test_applies_chat_template(spark):
    examples_df = expand_prefix_targets(
        make_df(
            spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "### Yes")], TURNS_SCHEMA
        )
    )
    expected_text = "### user: Hi</turn>\n### assistant: \\h Yes</turn>\n"
    assert examples_df.collect() == [(1, 2, True, 0, expected_text, 35, 41)]
    assert audit_examples(examples_df).first().formatted_chars == len(expected_text)


def test_empty_table(spark):
    assert (
        audit_examples(
            expand_prefix_targets(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
