import pytest

from rollgap.operators import membership
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import make_df, collect_sorted

IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]


def ids(spark, values, dtype="long"):
    return make_df(spark, f"id {dtype}", [(value,) for value in values])


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_ids_matches_plain_join(spark, either_join, how):
    left_df = ids(spark, [*IDS, 0, 1, None])
    right_df = ids(spark, [*IDS[::2], 0, 5, None])
    assert collect_sorted(
        membership.filter_by_ids(left_df, right_df, "id", how)
    ) == collect_sorted(left_df.join(right_df, "id", how))


def test_has_unique_ids_rejects_duplicates_nulls_and_strings(spark):
    dfs = (
        ids(spark, IDS),
        ids(spark, [*IDS, 63]),
        ids(spark, [1, None]),
        ids(spark, ["a"], "string"),
    )
    assert [membership.has_unique_ids(df, "id") for df in dfs] == [
        True,
        False,
        False,
        False,
    ]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(membership, "_SIEVE_WORDS", 1)
    df, keys_df = spark.range(500), spark.range(20)
    candidates, rejected = (
        collect_sorted(membership.bloom_prefilter(df, ["id"], keys_df, how))
        for how in ("left_semi", "left_anti")
    )
    assert (
        set(collect_sorted(keys_df)) < set(candidates)
        and rejected
        and sorted(candidates + rejected) == collect_sorted(df)
    )


def test_with_first_label_shuffles_bitmaps_and_picks_first_label(spark):
    priority_labels_df = spark.range(-3000, 3000, 2).selectExpr(
        "id", "0 AS place", "'z' AS label"
    )
    labels_df = (
        spark.range(3000)
        .selectExpr("id", "1 AS place", "'a' AS label")
        .union(priority_labels_df)
    )
    result_df = membership.with_first_label(
        ids(spark, [None, -2, -1, 0, 63, 63, 9000]), labels_df, "id", "label", "place"
    )
    assert (
        max(shuffle.n_rows for shuffle in find_shuffles_with_columns(result_df)) < 200
    )
    assert collect_sorted(result_df) == [
        (None, None),
        (-2, "z"),
        (-1, None),
        (0, "z"),
        (63, "a"),
        (63, "a"),
        (9000, None),
    ]


@without_broadcasts
def test_anti_join_does_not_shuffle_unmatched_rows(spark, either_join):
    df = ids(spark, [None, *range(1000)]).selectExpr("-id AS load", "id")
    excluded_keys_df = ids(spark, [None, 3, 3, 7])
    result_df = membership.anti_join_keys(df, excluded_keys_df)
    assert (
        sum(shuffle.n_rows for shuffle in find_shuffles_with_columns(result_df, "load"))
        < 10
    )
    assert collect_sorted(result_df) == collect_sorted(
        df.join(excluded_keys_df, "id", "left_anti"), "load", "id"
    )
