"""Quality filtering with two fixed rules, followed by a decision list learned from labelled documents.

Python workers compute the raw counts for each text. The ratios and the rules applied to them form a single
human-readable Spark expression that also gives the reason for each rejection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, when, xxhash64

from rollgap.llm.decision_list import Rule, first_matching_rule, learn_rules
from rollgap.llm.tasks import sample_labelled_docs, compute_text_columns
from rollgap.llm.words import (
    TokenizedTexts,
    to_object_array,
    combine_hashes,
    hash_skipgrams,
    segment_sums,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
MAX_EXAMPLES = 20_000

# Features available to rules, as (numerator, denominator). Ratios make a rule apply equally to short and long texts.
STATISTICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_SYMBOLS = b"#*$%&|<>"
_COUNTS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,
    n_distinct_words long, n_upper_words long, n_digits long, n_shouts long, n_stops long"""


def _count_distinct(
    tokens: TokenizedTexts, mask: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Count the distinct tokens in each text, considering only those selected by ``mask``."""
    n_codes = max(len(tokens.vocabulary), 1)
    pairs = pd.unique((tokens.owners() * n_codes + tokens.codes)[mask])
    return np.bincount(pairs // n_codes, minlength=len(tokens.bounds) - 1)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words covered by its repeated ``REPEAT_WORDS``-grams. N-grams are compared by 64-bit hash."""
    starts = words.window_starts(REPEAT_WORDS)
    ngram_hashes = combine_hashes(
        hash_skipgrams(words.hashes(), range(REPEAT_WORDS))[starts],
        words.owners()[starts].astype(np.uint64),
    )
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    return segment_sums(
        words.covered(repeated_starts, repeated_starts + REPEAT_WORDS), words.bounds
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = ~to_object_array(pc.ascii_is_space(lines.vocabulary))[lines.codes]
    n_lines = segment_sums(is_nonblank, lines.bounds)
    encoded = to_object_array(texts.cast(pa.binary()))
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )

    def sum_over_words(values: pa.Array) -> np.ndarray:
        return segment_sums(to_object_array(values)[words.codes], words.bounds)

    def count_chars(chars: bytes) -> np.ndarray:
        return byte_counts[:, list(chars)].sum(axis=1)

    return {
        "n_words": words.counts(),
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": n_lines - _count_distinct(lines, is_nonblank),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct(words),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_digits": count_chars(b"0123456789"),
        "n_shouts": count_chars(b"!?"),
        "n_stops": count_chars(b".,;:"),
    }


def text_counts() -> dict[str, Column]:
    """Return the ``text`` counts used by the rules. Words are split on ASCII whitespace; null is treated as empty.

    ``n_words``, ``n_distinct_words``, ``n_upper_words`` and ``word_chars`` (code points) describe the words, and
    ``n_repeat_words`` counts words in an 8-gram that occurs more than once. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_symbols`` counts ``#*$%&|<>``, ``n_digits`` 0 to 9,
    ``n_shouts`` ``!?`` and ``n_stops`` ``.,;:``.
    """
    return compute_text_columns(
        lambda batches: map(_compute_counts, batches), _COUNTS_SCHEMA
    )


def _statistic_columns(counts: dict[str, Column]) -> dict[str, Column]:
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in STATISTICS.items()
    }


def _base_failure_reason(counts: dict[str, Column]) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too short").when(
        too_repetitive, "too repetitive"
    )


def _rejection_reason(counts: dict[str, Column], rules: Sequence[Rule]) -> Column:
    return coalesce(
        _base_failure_reason(counts),
        first_matching_rule(rules, _statistic_columns(counts)),
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but are 0 in ``labels`` (``doc_id``, ``quality``).

    Training uses the statistics of at most ``max_examples`` labelled documents. Null and conflicting labels are
    ignored, and duplicate rows count once. No rules are returned unless both classes have examples.
    """
    counts = text_counts()
    examples = sample_labelled_docs(docs, labels, "quality", max_examples).select(
        xxhash64("doc_id").alias("order"),
        "label",
        _base_failure_reason(counts).isNull().alias("undecided"),
        *(column.alias(name) for name, column in _statistic_columns(counts).items()),
    )
    table = (
        examples.distinct()
        .orderBy(*examples.columns)
        .limit(max_examples)
        .toArrow()
        .filter(pc.field("undecided"))
    )
    return learn_rules(
        {name: table[name].to_numpy() for name in STATISTICS},
        ~table["label"].to_numpy(),
    )


def with_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the ``text_counts`` columns, ``base_failed``, ``kept`` and the rejection reason ``rejected_by``.

    The fixed rules reject texts with fewer than 20 words, including null and empty texts, and texts with over 30% of
    their words in repeated n-grams. Other texts are kept unless one of ``rules`` matches. A very long text is processed
    whole by one task. Rows are processed independently, other columns pass through unless their names match the new
    columns, and empty input gives an empty result.
    """
    counts = text_counts()
    reason = _rejection_reason(counts, rules)
    result_columns = {
        "base_failed": _base_failure_reason(counts).isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return docs.withColumns(counts | result_columns)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that ``with_quality`` would mark as ``kept``, with their columns unchanged."""
    return docs.where(_rejection_reason(text_counts(), rules).isNull())
