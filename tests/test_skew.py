import pytest

from rollgap.operators.skew import skew_join, split_skewed_keys, dedupe_within_batches
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import make_df, collect_sorted


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, how):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "md5(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_optimization(joined_df) -> bool:
        assert len(joined_df.collect()) == 50_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_optimization(skew_join(df, counts_df, ["key"], how))
    assert not uses_skew_optimization(df.join(counts_df, "key", how))


@pytest.mark.parametrize("listed_keys", [1, 2])
def test_split_skewed_keys_handles_any_number_of_hot_keys(spark, listed_keys):
    df = make_df(spark, "key string", [(key,) for key in "aaabbbccd"])
    regular_df, skewed_df = split_skewed_keys(df, ["key"], 2, listed_keys)
    assert [
        "".join(key for (key,) in collect_sorted(split_df))
        for split_df in (regular_df, skewed_df)
    ] == ["ccd", "aaabbb"]
    assert split_skewed_keys(df, ["key"], 3, listed_keys)[1] is None


def test_dedupe_within_batches_removes_duplicates(spark):
    df = make_df(
        spark,
        "a string, b int",
        [("x", 1), (None, 1), ("x", 1), (None, 1), ("x", None)],
    ).coalesce(1)
    assert collect_sorted(dedupe_within_batches(df)) == [
        (None, 1),
        ("x", None),
        ("x", 1),
    ]


@without_broadcasts
def test_skew_join_shuffle_size_is_close_to_plain_join_for_numeric_rows(
    spark, either_join
):
    left_df = spark.range(20_000).selectExpr("id", "id * 7 AS value")
    right_df = spark.range(0, 20_000, 2)
    (skew_shuffle,), (plain_shuffle,) = (
        find_shuffles_with_columns(df, "value")
        for df in (skew_join(left_df, right_df, ["id"]), left_df.join(right_df, "id"))
    )
    assert (
        skew_shuffle.n_rows == plain_shuffle.n_rows
        and skew_shuffle.n_bytes < 1.25 * plain_shuffle.n_bytes
    )
