import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lead, row_number

from rollgap.operators import ordering
from rollgap.operators.sketches import estimate_heavy_hitters
from tests.tables import make_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one hot key.

    Partition coalescing is disabled so that the hot key spans several tasks.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            rng.choice([None, 1, 2, n]),
            -n * 3,
        )
        for n in range(900)
    ]
    return make_df(session, "key string, time int, id long", rows)


HISTORY_SPEC = ("key",), ("time", "id")


def history_window():
    return Window.partitionBy("key").orderBy("time", "id")


def test_row_index_matches_window_row_number(skewed):
    expected_df = skewed.withColumn(
        "row_index", row_number().over(history_window()) - 1
    )
    assert collect_sorted(
        ordering.with_row_index(skewed, *HISTORY_SPEC)
    ) == collect_sorted(expected_df)


def test_previous_row_matches_window_lag(skewed):
    result_df = ordering.with_previous_row(skewed, *HISTORY_SPEC, ["id"])
    assert collect_sorted(result_df, "id", "previous.id") == collect_sorted(
        skewed.select("id", lag("id").over(history_window()))
    )


def test_first_and_last_per_key_sort_nulls_first(skewed):
    flagged_df = skewed.withColumns(
        {
            "first": lag("id").over(history_window()).isNull(),
            "last": lead("id").over(history_window()).isNull(),
        }
    )
    assert collect_sorted(
        ordering.first_per_key(skewed, *HISTORY_SPEC)
    ) == collect_sorted(flagged_df.filter("first"), *skewed.columns)
    assert collect_sorted(
        ordering.last_per_key(skewed, *HISTORY_SPEC)
    ) == collect_sorted(flagged_df.filter("last"), *skewed.columns)


def test_tied_counts_get_the_same_rank(spark):
    ranked_df = ordering.with_rank_by_count(
        make_df(spark, "n long", [(5,), (0,), (5,), (2,), (0,)]), "n"
    )
    assert collect_sorted(ranked_df) == [(0, 4), (0, 4), (2, 3), (5, 1), (5, 1)]


def test_slice_rows_handles_partial_and_empty_slices(spark):
    assert collect_sorted(ordering.slice_rows(spark.range(10), ["id"], 8, 5)) == [
        (8,),
        (9,),
    ]
    assert ordering.slice_rows(spark.range(10), ["id"], 0, 0).isEmpty()


def test_heavy_hitters_undercount_within_error_bound(skewed):
    keys_df = skewed.fillna("")
    true_counts = Counter(row.key for row in keys_df.collect())
    estimates = dict(collect_sorted(estimate_heavy_hitters(keys_df, "key", 5)))
    assert len(estimates) < len(true_counts)
    assert all(
        0 <= count - estimates.get(key, 0) <= 900 / 6
        for key, count in true_counts.items()
    )


def test_heavy_hitters_compare_full_keys_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    keys_df = make_df(
        session, "key string", [("a\0b",), ("a\0c",), ("",), ("a\0b",), ("a",)]
    ).coalesce(1)
    assert collect_sorted(estimate_heavy_hitters(keys_df, "key", 9)) == [
        ("", 1),
        ("a", 1),
        ("a\0b", 2),
        ("a\0c", 1),
    ]


def test_row_index_joins_back_to_source_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(6).selectExpr("id AS row", "id % 3 AS key")
    indexed_df = ordering.with_row_index(df.select("key").distinct(), [], ["key"])
    assert collect_sorted(df.join(indexed_df, "key"), "row", "row_index") == [
        (row, row % 3) for row in range(6)
    ]
