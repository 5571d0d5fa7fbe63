"""Score document quality with a kernel classifier trained on text statistics.

Unlike the keep-or-reject rules, the classifier gives a calibrated probability for ranking or mixing a corpus. Only
``with_statistics`` reads the text. Persist its small feature vectors so that training and scoring share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, greatest, lit, log1p, sqrt, when

from rollgap.llm.kernel_ridge import N_FEATURES, KernelClassifier, fit_classifier
from rollgap.llm.quality import STATISTICS, text_counts
from rollgap.llm.tasks import consistent_labels
from rollgap.operators.skew import skew_join

_HAS_WORDS = "statistics[0] > 0"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``statistics`` feature vector: the log word count of ``text``, followed by the ``STATISTICS`` ratios.

    Most ratios are near 0 with a long tail, which would hide small differences from a kernel, so they are transformed
    with ``sqrt(log1p(x))``. A null, empty or blank text gives all zeros, and a very long text is processed whole by one
    task. Rows are processed independently, other columns pass through unless named ``statistics``, and empty input
    gives an empty result.
    """
    counts = text_counts()
    ratios = (
        counts[numerator] / greatest(counts[denominator], lit(1))
        for numerator, denominator in STATISTICS.values()
    )
    statistics = array(
        log1p(counts["n_words"]), *(sqrt(log1p(ratio)) for ratio in ratios)
    )
    return docs.withColumn("statistics", statistics.cast("array<float>"))


def train_quality_classifier(
    docs_with_stats: DataFrame, labels: DataFrame, n_features: int = N_FEATURES
) -> KernelClassifier | None:
    """Fit a classifier to ``labels`` (``doc_id``, ``quality``) on the ``statistics`` of all labelled rows, unsampled.

    Null ids, null labels, ids with conflicting labels and texts without words are ignored. Duplicate labels count once,
    but duplicate documents count each time. Other columns are ignored. Returns None if there are no training examples.
    """
    vectors = docs_with_stats.filter(_HAS_WORDS).selectExpr(
        "bigint(doc_id) AS doc_id", "statistics AS vector"
    )
    return fit_classifier(
        skew_join(vectors, consistent_labels(labels, "quality"), ["doc_id"]), n_features
    )


def with_quality_score(
    docs_with_stats: DataFrame, classifier: KernelClassifier | None
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed from ``statistics`` alone.

    Texts without words score 0. If ``classifier`` is None, all other texts score 0.5. Rows are processed independently,
    other columns pass through unless named ``quality_score``, and empty input gives an empty result.
    """
    probability = (
        lit(0.5) if classifier is None else classifier.probability("statistics")
    )
    return docs_with_stats.withColumn(
        "quality_score", when(expr(_HAS_WORDS), probability).otherwise(0.0)
    )
