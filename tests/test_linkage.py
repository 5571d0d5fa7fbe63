import random
import string

import numpy as np
import pyarrow as pa
import pytest

from rollgap.functions import similarity
from rollgap.operators import fuzzy, linkage
from rollgap.operators.fuzzy import find_similar_pairs
from tests.brute_force import ratio
from tests.tables import make_df, collect_sorted


def voter_addresses(spark, *keys):
    rows = [(key.split(" ")[0], key.split(" ")[-1], key) for key in keys]
    return make_df(
        spark, "vf_streetno string, vf_zip5 string, vf_street_address string", rows
    )


def addresses(spark, *keys):
    rows = [
        (row_id, key.split(" ")[0], key.split(" ")[-1], key)
        for row_id, key in enumerate(keys)
    ]
    return make_df(
        spark,
        "row_id long, oa_number string, oa_postcode string, oa_street_address string",
        rows,
    )


def test_exact_matching_normalizes_case_on_address_side_only(spark):
    voters = voter_addresses(spark, "1 OAK ST 78701", "2 CR 5 78701")
    homes = addresses(
        spark, "1 Oak St 78701", "1 OAK ST 78701", "2 County Road 5 78701"
    )
    assert collect_sorted(linkage.exact_pairs(voters, homes), "row_id") == [(0,), (1,)]
    assert collect_sorted(
        linkage.find_unmatched_addresses(homes, voters), "row_id"
    ) == [(2,)]
    assert collect_sorted(
        linkage.find_unmatched_voters(voters, homes), "vf_streetno"
    ) == [("2",)]
    sides = collect_sorted(linkage.match_by_key(voters, homes), "row_id", "side")
    assert sides == [(None, "voter"), (0, "both"), (1, "both"), (2, "address")]


def test_fuzzy_match_cutoff_threshold_score_direction_and_tie_breaking(spark):
    expected = {
        "101 MAIN ST 78701": ("101 S MAIN ST 78701", 17 / 18, True),
        "10 OAK ST 78701": ("10 OAK DR 78701", 13 / 15, False),
        "100 TIDE ST 78701": ("100 DIET ST 78701", 14 / 17, False),
        "102 OAK ST 78701": ("", 0, False),
        "103 OAK ST 78701": ("", 0, False),
        "104 ELM ST ": ("104 ELMS ST ", 22 / 23, True),
    }
    other_candidates = (
        "101 N MAIN ST 78701",
        "101 E MAIN ST 78701",
        "102 WILLOW BEND PARKWAY 78701",
        "103 OAK ST 78702",
    )
    homes = addresses(
        spark, *other_candidates, *(match for match, _, _ in expected.values() if match)
    )
    matches = linkage.fuzzy_matches(
        voter_addresses(spark, *expected), homes, 0.6, 0.867
    )
    assert {row[2]: row[3:] for row in collect_sorted(matches)} == expected


def test_rejected_claims_duplicate_addresses_only_when_enabled(spark):
    homes = addresses(spark, "1 A 7", "2 B 7", "3 C 7")
    rows = [
        (5, "1 A 7", 0.7, False),
        (6, "1 A 7", 0.7, False),
        (7, "2 B 7", 0.9, True),
        (8, "2 B 7", 0.8, False),
    ]
    claims = make_df(
        spark,
        "record_id long, fuzzy_match string, fuzzy_score double, accepted boolean",
        rows,
    )
    assert collect_sorted(linkage.voterless_addresses(homes, claims), "row_id") == [
        (0,),
        (2,),
    ]
    by_claim = linkage.voterless_addresses(homes, claims, keep_rejected_claims=True)
    assert collect_sorted(by_claim, "row_id", "claim_record_id", "claim_score") == [
        (0, 5, 0.7),
        (0, 6, 0.7),
        (1, 8, 0.8),
        (2, None, None),
    ]


@pytest.mark.parametrize(("top", "bundle_size"), [(1, 25), (3, 1000), (None, 40)])
def test_skewed_block_matches_all_pairs_scoring(spark, top, bundle_size):
    rng = random.Random(3)
    texts, candidates = (
        sorted(
            {
                (
                    n % 9 == 0,
                    "".join(rng.choices("ABÑ ", k=rng.choice([0, 5, 8, 9, 70]))),
                )
                for n in range(130)
            }
        )
        for _ in range(2)
    )
    input_dfs = make_df(spark, "block boolean, text string", texts), make_df(
        spark, "block boolean, candidate string", candidates
    )
    result = find_similar_pairs(*input_dfs, ["block"], 0.6, top, bundle_size).collect()
    for block, text in texts:
        block_candidates = [
            candidate
            for candidate_block, candidate in candidates
            if candidate_block == block
        ]
        scored = [
            (
                ratio(candidate, text),
                candidate,
                ratio(text, candidate),
                len(block_candidates),
            )
            for candidate in block_candidates
        ]
        actual = [
            (r.rank_score, r.candidate, r.score, r.n_candidates)
            for r in result
            if (r.block, r.text) == (block, text)
        ]
        assert (
            sorted(actual, reverse=True)[:top]
            == sorted((row for row in scored if row[0] >= 0.6), reverse=True)[:top]
        )


def make_misspelt_block(n_streets, letters=string.ascii_uppercase, most_typos=1):
    """Generate misspelt and original keys for synthetic streets that share a house number and ZIP code."""
    rng = random.Random(n_streets)
    names = [
        "".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(n_streets)
    ]
    streets = [name + rng.choice([" ST", " DR", " AVE"]) for name in names]
    misspelt = []
    for street in streets:
        for _ in range(rng.randint(1, most_typos)):
            pos = rng.randrange(len(street))
            letter = rng.choice(letters)
            street = (
                street[:pos]
                + rng.choice(["", letter, letter + street[pos]])
                + street[pos + 1 :]
            )
        misspelt.append(street)
    return (
        sorted({f"1 {street} 78701" for street in side}) for side in (misspelt, streets)
    )


def find_top_pairs(spark, texts, candidates, top, **options):
    keys_by_col = {"text": texts, "candidate": candidates}
    pairs_by_text = {}
    input_dfs = (
        make_df(
            spark, f"block int, {name} string", [(0, key) for key in keys_by_col[name]]
        )
        for name in keys_by_col
    )
    for row in find_similar_pairs(*input_dfs, ["block"], 0.6, top, **options).collect():
        pairs_by_text.setdefault(row.text, []).append(
            (row.rank_score, row.candidate, row.score)
        )
    return {
        text: sorted(pairs, reverse=True)[:top] for text, pairs in pairs_by_text.items()
    }


@pytest.mark.parametrize(("top", "most_sharers"), [(1, 128), (3, 3)])
def test_deletion_index_finds_top_matches_among_ties_at_any_depth(
    spark, monkeypatch, top, most_sharers
):
    monkeypatch.setattr("rollgap.operators.deletion_index._MOST_SHARERS", most_sharers)
    texts, candidates = make_misspelt_block(160, "ABÑ", most_typos=5)
    texts.append("1 " + "X" * 40 + " 78701")
    ranked = {
        text: sorted(
            ((ratio(candidate, text), candidate) for candidate in candidates),
            reverse=True,
        )
        for text in texts
    }
    expected = {
        key: [
            (*pair, ratio(key, pair[1])) for pair in ranked[key][:top] if pair[0] >= 0.6
        ]
        for key in texts
    }
    result = find_top_pairs(
        spark, texts, candidates, top, bundle_size=50, pairs_per_entry=0.2
    )
    assert result == {text: pairs for text, pairs in expected.items() if pairs}


def test_comparison_count_scales_roughly_linearly_with_block_size(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    totals = []

    def count_comparisons(compare):
        def wrapper(*args):
            scores = compare(*args)
            comparison_count.add(scores.size)
            return scores

        return wrapper

    for module, name in (
        (fuzzy, "ratio_ceilings"),
        (fuzzy, "ratios"),
        (similarity, "ratios"),
    ):
        monkeypatch.setattr(module, name, count_comparisons(getattr(module, name)))
    for n_streets in (8000, 16_000):
        texts, candidates = make_misspelt_block(n_streets)
        assert len(find_top_pairs(spark, texts, candidates, 1)) == len(texts)
        totals.append(comparison_count.value - sum(totals))
    assert totals[0] < 10 * 8000 and totals[1] < 2.2 * totals[0]


def brute_force_cross_zip_pairs(queries, keys, threshold):
    """Yield cross-ZIP matches by brute force, pruning only pairs with too few shared characters (ignoring order)."""
    char_counts = np.array(
        [np.bincount(list(key.upper().encode()), minlength=128) for key in keys]
    )
    for text in queries:
        n_shared = np.minimum(
            char_counts, np.bincount(list(text.encode()), minlength=128)
        ).sum(axis=1)
        for index in np.flatnonzero(
            2 * n_shared >= (threshold - 1e-9) * (char_counts.sum(axis=1) + len(text))
        ):
            key = keys[index]
            if (
                text.split(" ")[-1] != key.split(" ")[-1]
                and (score := ratio(text, key.upper())) >= threshold
            ):
                yield text, index, key, score


def test_dissimilar_keys_in_small_block_are_pruned_before_scoring(monkeypatch):
    scored = set()
    texts = ["12 MAIN ST 78701", "12 BLUEWOOD CV 79936"]
    monkeypatch.setattr(
        fuzzy, "ratios", lambda a, b: scored.update(a, b) or similarity.ratios(a, b)
    )
    (pairs,) = fuzzy._score_buckets(
        pa.array([texts]), pa.array([["12 MAIN ST 78702"]]), 0.867, None
    ).to_pylist()
    assert [pair["text"] for pair in pairs] == texts[:1] and texts[1] not in scored
