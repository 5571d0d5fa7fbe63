"""Streaming deduplication of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollgap.operators.addresses import ADDRESS_COLUMNS, clean_addresses
from rollgap.operators.ordering import first_per_key
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize
from rollgap.settings import DEFAULTS, Settings
from rollgap.streaming.arrivals import Inbox, await_queries


def stream_address_dedupe(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and deduplicate incoming addresses, keeping the row with the lowest ``row_id`` and a row count per key.

    The result is independent of arrival order. The stored table is the only state, so each micro-batch uses adaptive
    query execution, and skewed cells in the ZIP lookup are split as in any other job.
    """
    run = PipelineRun(spark, data_dir, settings)
    warehouse = run.warehouse
    zip_index = run.zip_index
    table = "address_keys"
    keys = ["oa_street_address"]

    def prepare_addresses(df: DataFrame) -> DataFrame:
        cleaned_df = clean_addresses(df, zip_index, run.rules)
        return cleaned_df.selectExpr(
            *keys, "row_id", "oa_postcode", "oa_lon", "oa_lat", "1L AS n_rows"
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped_df = first_per_key(df, keys, ["row_id"], F.sum("n_rows").alias("total"))
        return deduped_df.withColumn("n_rows", col("total")).drop("total")

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_df = materialize(deduplicate(prepare_addresses(batch_df)))
        existing_df = warehouse.read_merged(
            table, keys, incoming_df.schema, among=incoming_df
        )
        warehouse.upsert(
            table, deduplicate(incoming_df.unionByName(existing_df)), keys, tag=tag
        )

    stream_df = inbox.read(spark, "address_points").select(
        "row_id", *ADDRESS_COLUMNS[2:]
    )
    await_queries(inbox.start(stream_df, warehouse, table, upsert_batch))
    return warehouse.read_merged(table, keys, prepare_addresses(stream_df).schema)
