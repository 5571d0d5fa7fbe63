"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other tables. Every
row is evaluated on its own text, even if its id is null or duplicated. Each text, however long, is loaded in full by a
single task. Extra columns pass through, except that ``n_chars``, ``ids`` and ``n_tokens`` are overwritten by the stages
that produce them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollgap.llm.bpe import with_token_ids
from rollgap.llm.decontamination import drop_contaminated
from rollgap.llm.near_duplicates import drop_near_duplicates
from rollgap.llm.quality import drop_low_quality, learn_quality_rules
from rollgap.llm.queries import table, load_bpe_vocabulary
from rollgap.llm.secret_scan import find_common_identifiers, redact_secrets
from rollgap.llm.tasks import materialize_and_clean_shuffle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and those learned from ``labels``. Null and empty texts are dropped."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id. Blank texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, keeping all rows. Null text becomes an empty string."""
    return redact_secrets(docs, find_common_identifiers(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return with_token_ids(docs, load_bpe_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
