"""Bitmap-based membership tests against another table's keys or IDs, to avoid shuffling the rows being tested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from rollgap.runtime import broadcast_if_small, materialize_with_count

# Maximum number of Bloom filter words (one per row) to broadcast, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20

# Size of one bitmap row in a broadcast, in bytes.
_WORD_BYTES = 40


def _build_bitmap(rows: DataFrame, number: str, *by: str) -> DataFrame:
    """Build a bitmap of an integer expression: 64 ``_bits`` per ``_word``, with the input row count in ``_n_rows``."""
    words = rows.groupBy(*by, expr(f"shiftright({number}, 6)").alias("_word"))
    return words.agg(
        expr(f"bit_or(shiftleft(1L, int({number} & 63))) AS _bits"),
        count("*").alias("_n_rows"),
    )


def _join_bitmap(
    rows: DataFrame, number: str, bitmap: DataFrame, how: str
) -> DataFrame:
    return rows.join(
        bitmap,
        expr(
            f"_word = shiftright({number}, 6) AND getbit(_bits, int({number} & 63)) = 1"
        ),
        how,
    )


def bloom_prefilter(
    rows: DataFrame, keys: Sequence[str], wanted: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return all rows whose SQL expressions ``keys`` match a row of ``wanted``, plus some false positives.

    ``left_anti`` returns the remaining rows instead. The Bloom filter has a bounded size and is broadcast, so ``rows``
    is not shuffled. The false positive rate grows with the number of keys in ``wanted``, so an exact join must follow.
    Key types must match on both sides.
    """
    probe_hash, build_hash = (
        f"(xxhash64({', '.join(exprs)}) & {64 * _SIEVE_WORDS - 1})"
        for exprs in (keys, wanted.columns)
    )
    return _join_bitmap(
        rows, probe_hash, broadcast(_build_bitmap(wanted, build_hash)), how
    )


def anti_join_keys(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Perform an exact anti join on all columns of ``excluded_keys``, avoiding a shuffle for most retained rows."""
    keys = excluded_keys.columns
    false_positives = bloom_prefilter(rows, keys, excluded_keys).join(
        excluded_keys.distinct(), keys, "left_anti"
    )
    return bloom_prefilter(rows, keys, excluded_keys, "left_anti").unionByName(
        false_positives
    )


def filter_by_ids(
    rows: DataFrame, others: DataFrame, id_col: str, how: str = "left_semi"
) -> DataFrame:
    """Perform an exact semi or anti join on an integer ID. ``rows`` is not shuffled if the bitmap can be broadcast."""
    bitmap, n_words = materialize_with_count(
        _build_bitmap(others, id_col).drop("_n_rows")
    )
    return _join_bitmap(
        rows, id_col, broadcast_if_small(bitmap, n_words * _WORD_BYTES), how
    )


def has_unique_ids(rows: DataFrame, id_col: str) -> bool:
    """Return whether ``id_col`` is a bigint column with unique, non-null values."""
    if dict(rows.dtypes).get(id_col) != "bigint":
        return False
    return (
        _build_bitmap(rows, id_col).filter("NOT bit_count(_bits) <=> _n_rows").isEmpty()
    )


def with_first_label(
    rows: DataFrame, labelled: DataFrame, id_col: str, label: str, order_col: str
) -> DataFrame:
    """Add the first ``label`` by ``order_col`` for each row's integer ID, or null if the ID has no label.

    Labels must have low cardinality, because each label's IDs are shuffled as a separate bitmap.
    """
    bitmaps = _build_bitmap(labelled, id_col, order_col, label).groupBy("_word")
    labels_by_word = bitmaps.agg(
        sort_array(collect_list(struct(order_col, label, "_bits"))).alias("_labels")
    )
    first_label_sql = f"get(filter(_labels, listed -> getbit(listed._bits, int({id_col} & 63)) = 1), 0).{label} AS {label}"
    return rows.join(
        labels_by_word, expr(f"_word = shiftright({id_col}, 6)"), "left"
    ).selectExpr(*rows.columns, first_label_sql)
