"""Streaming jobs that process incoming voter records.

Records can arrive months late and must not be dropped, so these streams use no watermark. State holds one entry per
person or change, and results are independent of batch size and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollgap.operators.ordering import first_per_key
from rollgap.operators.skew import skew_join, dedupe_within_batches
from rollgap.operators.voters import (
    PERSON_ID,
    get_latest_records,
    with_precinct_key,
    with_voter_keys,
)
from rollgap.plans.run import PipelineRun
from rollgap.runtime import materialize, union_all
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.schemas import SCHEMAS
from rollgap.streaming.arrivals import Inbox, await_queries

# The Monday on or before updated_at, in UTC regardless of the session time zone.
_WEEK_START_EXPR = "trunc(date_from_unix_date(int(floor(unix_seconds(updated_at) / 86400))), 'week') AS week_start"


def read_keyed_voter_stream(run: PipelineRun, inbox: Inbox) -> DataFrame:
    """Read the voter record stream and add address keys."""
    return with_voter_keys(inbox.read(run.spark, "voter_records"), run.rules)


def stream_current_voters(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each person's latest record and record count. Late-arriving records never overwrite newer ones."""
    run = PipelineRun(spark, data_dir, settings)
    warehouse = run.warehouse
    table_name = "current_voters"
    key_cols = [PERSON_ID]
    records_df = with_precinct_key(
        read_keyed_voter_stream(run, inbox), run.inputs.table("county_codes")
    )
    projected_df = records_df.select(
        PERSON_ID, "record_id", "updated_at", "vf_street_address", "vf_cntyvtd"
    )
    latest_df = get_latest_records(projected_df, count("*").alias("n_records"))
    await_queries(
        inbox.start(
            latest_df,
            warehouse,
            table_name,
            lambda batch_df, tag: warehouse.upsert(
                table_name, batch_df, key_cols, tag=tag
            ),
        )
    )
    return warehouse.read_merged(table_name, key_cols, latest_df.schema)


def stream_voter_matching(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join incoming records to the selected addresses by key, and queue unmatched records for fuzzy matching.

    If address keys differ only in case, the address with the lowest ``row_id`` is used. Addresses are persisted by
    key on the first run with these inputs, and each batch reads only the key ranges that contain its keys.
    """
    run = PipelineRun(spark, data_dir, settings)
    warehouse = run.warehouse
    table_filters = {
        "matched_arrivals": "n_addresses > 0",
        "fuzzy_queue": "n_addresses = 0",
    }
    join_keys = ["vf_street_address"]
    address_cols = ["row_id", "oa_lon", "oa_lat"]

    def build_address_lookup() -> DataFrame:
        keyed_df = run.selected_addresses.selectExpr(
            "upper(oa_street_address) AS vf_street_address", *address_cols
        )
        return first_per_key(keyed_df, join_keys, ["row_id"], count("*").alias("n"))

    lookup_addresses = run.lookup(
        "matchable_addresses", join_keys, build_address_lookup
    )

    def match_addresses(records_df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            records_df, lookup_addresses(records_df), join_keys, "left"
        )
        return joined_df.selectExpr(
            "record_id", *join_keys, "int(coalesce(n, 0)) AS n_addresses", *address_cols
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        results_df = materialize(match_addresses(batch_df))
        for table_name, condition in table_filters.items():
            warehouse.append(table_name, results_df.filter(condition), tag=tag)
            warehouse.compact(table_name)

    stream_df = read_keyed_voter_stream(run, inbox).select("record_id", *join_keys)
    await_queries(inbox.start(stream_df, warehouse, "voter_matching", write_batch))
    schema = match_addresses(spark.createDataFrame([], stream_df.schema)).schema
    return union_all(warehouse.read(table_name, schema) for table_name in table_filters)


def stream_geocode_cache(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Geocode each uncached voter address key in the stream once, and return the full cache.

    A key whose lookup keeps failing is not cached. It is retried if it arrives again after a restart.
    """
    run = PipelineRun(spark, data_dir, settings)
    cache, provider = run.need("geocode_cache", "batch_provider")
    keys_df = read_keyed_voter_stream(run, inbox).select("vf_street_address")
    await_queries(
        inbox.start(
            keys_df,
            run.warehouse,
            cache.name,
            lambda batch_df, tag: cache.refresh_batch(batch_df, provider, tag),
        )
    )
    return cache.read().selectExpr(
        *SCHEMAS["geocode_cache"], "added_by IS NOT NULL AS looked_up"
    )


def stream_precinct_activity(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count deduplicated record changes per precinct and week. Late rows update the week of their event time.

    Rows with a null timestamp or precinct key are quarantined.
    """
    run = PipelineRun(spark, data_dir, settings)
    warehouse = run.warehouse
    table_name = "precinct_activity"
    key_cols = ["vf_cntyvtd", "week_start"]
    records_df = with_precinct_key(
        inbox.read(spark, "voter_records"), run.inputs.table("county_codes")
    )
    is_valid = expr("updated_at IS NOT NULL AND vf_cntyvtd IS NOT NULL")
    changes_df = dedupe_within_batches(
        records_df.filter(is_valid).select(PERSON_ID, "updated_at", "vf_cntyvtd")
    ).dropDuplicates()
    weekly_df = changes_df.groupBy("vf_cntyvtd", expr(_WEEK_START_EXPR)).agg(
        count("*").alias("n_changes"), F.max("updated_at").alias("last_change")
    )
    invalid_df = records_df.filter(~is_valid)
    quarantine_table = "quarantine/uncountable_changes"
    await_queries(
        inbox.start(
            weekly_df,
            warehouse,
            table_name,
            lambda batch_df, tag: warehouse.upsert(
                table_name, batch_df, key_cols, tag=tag
            ),
        ),
        inbox.start(
            invalid_df,
            warehouse,
            quarantine_table,
            lambda batch_df, tag: warehouse.append(quarantine_table, batch_df, tag=tag),
        ),
    )
    return warehouse.read_merged(table_name, key_cols, weekly_df.schema)
