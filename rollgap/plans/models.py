"""Jobs for scoring, threshold calibration and model training on labelled data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    rint,
    row_number,
    when,
)

from rollgap.functions.similarity import bidirectional_similarity
from rollgap.operators import learning
from rollgap.operators.features import with_address_features, with_pair_features
from rollgap.operators.lookups import look_up
from rollgap.operators.skew import skew_join
from rollgap.plans.run import PipelineRun
from rollgap.runtime import run_concurrently, materialize
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.warehouse import Warehouse

MATCH_MODEL = "models/same_home"
RESIDENTIAL_MODEL = "models/residential"

_MIN_THRESHOLD_PERMILLE = 600


def _score_reviewed_pairs(run: PipelineRun) -> DataFrame:
    """Return the reviews with similarity scores in both directions, scoring each distinct pair only once."""
    reviews_df = run.inputs.table("match_reviews")
    pair_columns = ["voter_key", "address_key"]
    scores = bidirectional_similarity(*pair_columns)
    scored_df = (
        reviews_df.select(*pair_columns)
        .distinct()
        .withColumns({"rank_score": scores.back, "fuzzy_score": scores.forth})
    )
    return skew_join(reviews_df, scored_df, pair_columns)


def score_address_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each labelled pair in both directions and flag whether fuzzy matching would accept it."""
    is_accepted = (col("rank_score") >= settings.cutoff) & (
        col("fuzzy_score") >= settings.threshold
    )
    scored_df = _score_reviewed_pairs(PipelineRun(spark, data_dir, settings))
    return scored_df.select(
        "review_id", "rank_score", "fuzzy_score", is_accepted.alias("accepted")
    )


def calibrate_match_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and F1 on labelled pairs for thresholds 0.6 to 1 (step 0.001), and flag the best."""
    scored_df = _score_reviewed_pairs(PipelineRun(spark, data_dir, settings)).filter(
        "is_same IS NOT NULL"
    )
    rounded_permille = rint(col("fuzzy_score") * 1000).cast("int")
    floor_permille = rounded_permille - (
        col("fuzzy_score") < rounded_permille / 1000
    ).cast("int")
    # Pairs that fail every threshold go in a bucket just below the range. Only about 400 rows remain after aggregation.
    bucket = greatest(
        when(col("rank_score") >= settings.cutoff, floor_permille),
        lit(_MIN_THRESHOLD_PERMILLE - 1),
    )
    label_counts_df = scored_df.groupBy(bucket.alias("level")).agg(
        count_if("is_same").alias("same"), count_if(~col("is_same")).alias("other")
    )
    buckets_df = spark.range(_MIN_THRESHOLD_PERMILLE - 1, 1001).selectExpr(
        "int(id) AS level"
    )
    histogram_df = buckets_df.join(label_counts_df, "level", "left").fillna(0)

    accepted_window = Window.orderBy(desc("level"))
    rejected_window = accepted_window.rowsBetween(1, Window.unboundedFollowing)
    confusion_counts = {
        "tp": F.sum("same").over(accepted_window),
        "fp": F.sum("other").over(accepted_window),
        "fn": F.sum("same").over(rejected_window),
    }
    curve_df = histogram_df.withColumns(confusion_counts).filter(
        col("level") >= _MIN_THRESHOLD_PERMILLE
    )
    metrics_df = curve_df.selectExpr(
        "level AS threshold_permille",
        *confusion_counts,
        "try_divide(tp, tp + fp) AS match_precision",
        "try_divide(tp, tp + fn) AS match_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )
    f1_rank = row_number().over(Window.orderBy(desc("f1"), desc("threshold_permille")))
    return metrics_df.withColumn("is_best", (f1_rank == 1) & col("f1").isNotNull())


def _save_model_and_metrics(
    run: PipelineRun,
    name: str,
    model: LogisticRegressionModel,
    scored_df: DataFrame,
    label: str,
    baseline_col: str,
) -> None:
    """Save a model and report its cross-validated ROC AUC alongside that of a baseline score."""
    _, model_auc, baseline_auc = run_concurrently(
        run.spark,
        lambda: run.warehouse.publish(name, model.save, tag=run.tag),
        lambda: learning.compute_roc_auc(scored_df, label, "probability"),
        lambda: learning.compute_roc_auc(scored_df, label, baseline_col),
    )
    run.report(name, model_auc=model_auc, baseline_auc=baseline_auc)


def learn_match_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a classifier for whether two keys refer to the same home, and return out-of-fold predictions per pair.

    A model fitted on all labelled pairs is saved for ``score_new_pairs``.
    """
    run = PipelineRun(spark, data_dir, settings)
    reviews_df = learning.with_folds(
        run.inputs.table("match_reviews"), ["voter_key", "address_key"]
    )
    scored_df, model = learning.cross_validate(
        materialize(with_pair_features(reviews_df)), "is_same", penalty=1e-3
    )
    scored_df = materialize(scored_df)
    _save_model_and_metrics(
        run, MATCH_MODEL, model, scored_df, "is_same", "fuzzy_score"
    )
    return scored_df.select("review_id", "is_same", "fold", "probability")


def predict_residential(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a residential classifier on lookup responses, and return out-of-fold predictions for all cleaned addresses.

    The baseline is the residential rate among streets with the same last word. A model fitted on all labelled
    addresses is saved for ``score_new_addresses``.
    """
    run = PipelineRun(
        spark, data_dir, settings, keep=["distinct_addresses", "prepared_addresses"]
    )
    addresses_df, provider = run.need("prepared_addresses", "provider")
    label_expr = "CASE residential WHEN 'Residential' THEN true WHEN 'Commercial' THEN false END AS is_residential"
    enriched_df = look_up(
        learning.with_folds(addresses_df, ["row_id"]), "oa_street_address", provider
    )
    features_df = with_address_features(
        enriched_df.selectExpr(
            "row_id", label_expr, "fold", "oa_number", "oa_street", "oa_unit"
        )
    )
    scored_df, model = learning.cross_validate(
        materialize(features_df), "is_residential", penalty=1e-4
    )
    scored_df = materialize(scored_df)
    evaluation_df = learning.with_target_encoding(
        scored_df, "is_residential", "last_word", "baseline"
    )
    _save_model_and_metrics(
        run, RESIDENTIAL_MODEL, model, evaluation_df, "is_residential", "baseline"
    )
    return scored_df.select("row_id", "is_residential", "fold", "probability")


def _score_with_saved_model(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    model_version = Warehouse(rows.sparkSession, out_dir).latest(name)
    if model_version is None:
        raise FileNotFoundError(f"{out_dir} holds no {name}")
    return learning.with_probability(
        rows, LogisticRegressionModel.load(model_version.path)
    ).drop("features")


def score_new_pairs(pairs_df: DataFrame, out_dir: str) -> DataFrame:
    """Add the saved model's ``probability`` that ``voter_key`` and ``address_key`` refer to the same home."""
    return _score_with_saved_model(with_pair_features(pairs_df), out_dir, MATCH_MODEL)


def score_new_addresses(addresses_df: DataFrame, out_dir: str) -> DataFrame:
    """Add the saved model's ``probability`` that an address is residential."""
    return _score_with_saved_model(
        with_address_features(addresses_df), out_dir, RESIDENTIAL_MODEL
    ).drop("last_word")
