"""Queries that run the operators on the tables in a data directory, replacing large outputs with digests.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from rollgap.llm.bpe import Vocabulary, with_token_ids
from rollgap.llm.chat import audit_examples, expand_prefix_targets
from rollgap.llm.decontamination import flag_contaminated
from rollgap.llm.masked_lm import train_masked_model, with_pseudo_likelihood
from rollgap.llm.near_duplicates import near_duplicate_components
from rollgap.llm.periodic_runs import with_periodic_runs
from rollgap.llm.quality import learn_quality_rules, with_quality
from rollgap.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_score,
    with_statistics,
)
from rollgap.llm.secret_scan import (
    SECRET_PATTERNS,
    find_common_identifiers,
    with_secrets,
)
from rollgap.llm.substrings import remove_repeated_passages
from rollgap.llm.tasks import limit_arrow_batch_size
from rollgap.llm.toxicity import learn_lexicon, with_toxicity
from rollgap.llm.warc_reader import read_warc, resolve_revisits
from rollgap.llm.warc_writer import PAGE_FIELD, write_warc
from rollgap.runtime import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE vocabulary with end-of-word markers from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def example_digests(conversations: DataFrame) -> DataFrame:
    """Expand conversations into training examples, then audit them by reconstructing each conversation."""
    return audit_examples(expand_prefix_targets(conversations, keep_tail=True))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams that also occur under a lower id, and return word counts and a text digest per document."""
    deduplicated_df = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex-matched ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = table(spark, data_dir, "documents")
    return with_secrets(docs, find_common_identifiers(docs), with_names=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = with_token_ids(
        table(spark, data_dir, "documents"), load_bpe_vocabulary(), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        *(sha2(c, 256).alias(f"{c}_sha256") for c in ("ids", "decoded")),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned quality rules."""
    docs = table(spark, data_dir, "documents")
    quality_df = with_quality(
        docs, learn_quality_rules(docs, table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents at 90% Jaccard similarity of 3-word shingles."""
    return near_duplicate_components(
        table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def _is_held_out() -> Column:
    """Flag the holdout set: a quarter of the ids, whose labels are excluded from training and used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = table(spark, data_dir, "documents")
    scored_df = with_toxicity(
        docs,
        learn_lexicon(docs, table(spark, data_dir, "labels").filter(~_is_held_out())),
    )
    return _select_predictions(scored_df, "toxicity", TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    features_df = materialize(
        with_statistics(table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    classifier = train_quality_classifier(
        features_df, table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _select_predictions(
        with_quality_score(features_df, classifier), "quality_score", QUALITY_THRESHOLD
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, first highest-exponent run, and digests of all runs and the collapsed text."""
    max_by_exponent = "(best, run) -> if(run.length * best.period > best.length * run.period, run, best)"
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    runs_df = with_periodic_runs(docs).withColumn(
        "best", expr(f"aggregate(runs, get(runs, 0), {max_by_exponent})")
    )
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), warc_dir)
    records_df = resolve_revisits(
        materialize(read_warc(spark, warc_dir, payloads=False))
    )

    def get_page_id(fields_col: str) -> Column:
        return col(fields_col)[PAGE_FIELD.lower()].cast("long")

    return records_df.select(
        get_page_id("fields").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        get_page_id("original_fields").alias("refers_to"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on all documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudo_likelihood(docs, train_masked_model(docs), keep_text=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that overlaps a benchmark item."""
    return flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
