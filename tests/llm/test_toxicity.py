"""Tests for lexicon matching and toxicity scoring. All abusive text is synthetic."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollgap.llm.lexicon import Lexicon, LexiconMatcher, folding
from rollgap.llm.toxicity import STARTER_LEXICON, learn_lexicon, with_toxicity
from tests.llm.corpus import make_df, edge_case_documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
TERMS = ["idiot*", "loser", "scum", "shut up", "stupid", "asshole"]
MATCHER = LexiconMatcher(TERMS, ["pond scum", "idiot proof"], folding())


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOTS!!", ["idiot*"]),
        ("1d10t, l0$er and $tup!d", ["idiot*", "loser", "stupid"]),
        ("ѕсuм ｓｃｕｍ 𝐬𝐜𝐮𝐦 sc\u200bum s\u0336cum SCUΜ", ["scum"] * 6),
        ("Shut\n  up.", ["shut up"]),
        ("closer to the scummy stupidity", []),
        ("Pond scum is idiot-proof", []),
        ("pond scum scum", ["scum"]),
        ("you scum!go, hi @loser |stupid|x", ["scum", "loser", "stupid"]),
        ("ídiot, a$$hole and @l0$er!!", ["idiot*", "asshole", "loser"]),
        ("pond $cum", []),
        ("", []),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, terms):
    assert [TERMS[term_id] for term_id in MATCHER.find(text)[0]] == terms


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"aá4@Ss5$bв .\u200b", "ass", "sab", "b as"]), max_size=25
    ).map("".join)
)
def test_matcher_agrees_with_brute_force_scan(text):
    normalized = text.translate(str.maketrans("á4S5в.", "aassb ", "\u200b"))
    terms = ["ass", "sab*", "b as"]
    expected = []
    for term_id, term in enumerate(terms):
        end_boundary = "" if term.endswith("*") else "(?![abs])"
        separator_pattern = term.rstrip("*").replace(" ", "[ @$]+")
        leet_pattern = (
            term.rstrip("*")
            .replace("a", "[a@]")
            .replace("s", "[s$]")
            .replace(" ", " +")
        )
        scans = (
            re.findall(f"(?<![abs])(?=({pattern}){end_boundary})", normalized)
            for pattern in (separator_pattern, leet_pattern)
        )
        expected += [term_id] * len(next(scans))
        expected += [
            term_id
            for match in next(scans)
            if re.search("[@$]", match) and re.search("[abs]", match)
        ]
    assert sorted(LexiconMatcher(terms, [], folding()).find(text)[0]) == expected


def test_learns_benign_phrases_as_exceptions(spark):
    def make_text(doc_id):
        phrase = ["you vile grobzor", "grobzor", "salted grobzor", *["and"] * 5][
            doc_id % 8
        ]
        return f"{random_text(doc_id, 20)} {phrase} {random_text(-doc_id, 20)}"

    docs = make_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    lexicon = learn_lexicon(
        docs,
        make_df(
            spark,
            [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(300)],
            LABELS_SCHEMA,
        ),
    )
    assert lexicon.exceptions == (
        *STARTER_LEXICON.exceptions,
        folding()("salted grobzor").strip(),
    )
    flagged = with_toxicity(docs, lexicon).filter("toxicity >= 0.3")
    assert {row.doc_id for row in flagged.collect()} == {
        doc_id for doc_id in range(400) if doc_id % 8 < 2
    }


def test_scores_reflect_weights_and_length_on_edge_cases(spark):
    lexicon = Lexicon({"scum": 4.0, "loser": 2.0}, bias=-2.0, pivot_words=10)
    rows = [
        (1, f"scum loser {random_text(1, 8)}"),
        (2, f"{random_text(1, 59_988)} scum loser"),
        *edge_case_documents(),
    ]
    log_odds = {1: -2 + 6 / 2, 2: -2 + 6 / 6000}
    actual = with_toxicity(
        make_df(spark, rows).selectExpr("*", "'high' AS toxicity"), lexicon
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row.toxicity == pytest.approx(
            1 / (1 + math.exp(-log_odds.get(row.doc_id, -2)))
        )
        assert row.n_toxic_terms == 2 * (row.doc_id in log_odds)


def test_learned_stems_match_unseen_and_obfuscated_words(spark):
    def make_text(doc_id):
        insults = (
            f"gr0bzor{random_text(doc_id, 1)} and Grobzor{random_text(-doc_id, 1)}"
            if doc_id % 5 == 0
            else "and"
        )
        return f"{random_text(doc_id, 25)} {insults} {random_text(-doc_id, 25)}"

    rows = [
        (doc_id, make_text(doc_id)) for doc_id in range(400)
    ] + edge_case_documents()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (9000, 0),
        (9020, 0),
        (None, 1),
        (301, None),
    ]
    docs = make_df(spark, rows)
    scored = with_toxicity(
        docs, learn_lexicon(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert {row.doc_id for row in scored.filter("toxicity >= 0.3").collect()} == set(
        range(0, 400, 5)
    )


def test_empty_inputs_and_insufficient_training_data(spark):
    assert (
        learn_lexicon(make_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA))
        == STARTER_LEXICON
    )
    assert (
        learn_lexicon(
            make_df(spark, [(1, "kind")]), make_df(spark, [(1, 0)], LABELS_SCHEMA)
        )
        == STARTER_LEXICON
    )
    empty_text_lexicon = learn_lexicon(
        make_df(spark, [(1, None), (2, "")]),
        make_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA),
    )
    assert empty_text_lexicon.weights == STARTER_LEXICON.weights
    assert with_toxicity(make_df(spark, [])).collect() == []
    assert (
        with_toxicity(make_df(spark, [(1, "kind")]), Lexicon({})).first().n_toxic_terms
        == 0
    )
