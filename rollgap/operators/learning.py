"""Cross-validated logistic regression with MLlib."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from rollgap.operators.skew import skew_join
from rollgap.runtime import (
    checkpoint,
    checkpoint_with_count,
    run_concurrently,
    new_scratch_path,
    union_all,
)

N_FOLDS = 5

_ROWS_PER_TASK = 100_000
_NO_FOLD = -1


def with_folds(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``fold`` by hashing the keys. Folds are roughly balanced, and a key's fold does not depend on other rows."""
    return df.withColumn("fold", pmod(xxhash64(*keys), lit(N_FOLDS)).cast("int"))


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``probability`` to rows with ``features``, rounded to remove noise from summation order."""
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def _prepare_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows in a deterministic order, with duplicates aggregated into a ``count`` weight."""
    labelled = df.selectExpr(
        "features", f"double({label_col}) AS label", "fold"
    ).filter("label IS NOT NULL")
    weighted, n_rows = checkpoint_with_count(
        labelled.groupBy("features", "label", "fold").count()
    )
    sort_keys = xxhash64("features"), "label", "fold"
    return checkpoint(
        weighted.repartition(
            1 + n_rows // _ROWS_PER_TASK, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    )


def _ensure_both_labels(training: DataFrame, present_labels: set[float]) -> DataFrame:
    """Add a placeholder row with all-zero features for each missing label, because fitting requires both classes."""
    if len(present_labels) == 2:
        return training
    n_features = training.schema["features"].metadata["ml_attr"]["num_attrs"]
    placeholders = training.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), n_features)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(1).alias("count"),
    )
    return union_all(
        [training, placeholders.filter(~col("label").isin(list(present_labels)))]
    )


def _fit(training: DataFrame, penalty: float) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, weightCol="count", maxIter=60, tol=1e-5
    )
    # Save and reload to drop the training summary: it references the session, which Spark 4.1 cannot always serialize.
    path = new_scratch_path(training.sparkSession, "model")
    estimator.fit(training).save(path)
    return LogisticRegressionModel.load(path)


def cross_validate(
    df: DataFrame, label_col: str, penalty: float
) -> tuple[DataFrame, LogisticRegressionModel]:
    """Return out-of-fold predictions for each ``fold``, and a final model trained on all labelled rows."""
    training = _prepare_training_rows(df, label_col)
    fold = col("fold")
    fold_labels = training.select("fold", "label").distinct().collect()
    training_sets = [
        _ensure_both_labels(
            training.filter(fold != held_out),
            {row.label for row in fold_labels if row.fold != held_out},
        )
        for held_out in (_NO_FOLD, *range(N_FOLDS))
    ]
    model, *fold_models = run_concurrently(
        df.sparkSession, *(partial(_fit, subset, penalty) for subset in training_sets)
    )
    predictions = (
        with_probability(df.filter(fold == fold_id), fold_model)
        for fold_id, fold_model in enumerate(fold_models)
    )
    return union_all(predictions).drop("features"), model


def with_target_encoding(
    df: DataFrame, label_col: str, key: str, output_col: str
) -> DataFrame:
    """Add the out-of-fold positive rate for each row's key, falling back to the overall out-of-fold rate, then 0.5."""
    counts = df.groupBy(key, "fold").agg(
        count_if(label_col).alias("n_true"), count(label_col).alias("n_labelled")
    )
    out_of_fold_counts = counts.withColumn(
        "fold", expr(f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold))")
    )
    positive_rate = try_divide(F.sum("n_true"), F.sum("n_labelled"))
    key_rates = out_of_fold_counts.groupBy(key, "fold").agg(
        positive_rate.alias("of_key")
    )
    overall_rates = out_of_fold_counts.groupBy("fold").agg(
        positive_rate.alias("of_all")
    )
    joined = skew_join(df, key_rates, [key, "fold"], "left").join(
        overall_rates, "fold", "left"
    )
    return joined.select(
        *df.columns, coalesce("of_key", "of_all", lit(0.5)).alias(output_col)
    )


def compute_roc_auc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Return the area under the ROC curve for the labelled rows, or None unless both classes are present."""
    counts = checkpoint(
        df.selectExpr(f"double({label_col}) AS label", score_col)
        .dropna()
        .groupBy("label", score_col)
        .count()
    )
    min_label, max_label = counts.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, weightCol="count", numBins=0
    ).evaluate(counts)
