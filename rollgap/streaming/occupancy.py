"""Incrementally count addresses with no current voter as voters register and move.

Each micro-batch produces three change sets in order: people, address keys, then ZIP codes. Each change set records
the previous values, and the next is derived from the persisted one. This makes replays idempotent: a replayed batch
resumes after the last committed change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rollgap.operators.ordering import last_per_key
from rollgap.operators.voters import PERSON_ID, RECENCY_ORDER
from rollgap.plans.run import PipelineRun
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.warehouse import Warehouse
from rollgap.streaming.arrivals import Inbox, await_queries
from rollgap.streaming.voters import read_keyed_voter_stream

_ADDRESSES_TABLE = "occupancy/addresses"
_PEOPLE_TABLE = "occupancy/people"
_KEYS_TABLE = "occupancy/keys"
_COUNTS_TABLE = "occupancy/counts"

_METRIC_COLUMNS = ("n_addresses", "n_without", "n_left")


def _with_previous_values(
    warehouse: Warehouse, name: str, changes_df: DataFrame, key: str
) -> DataFrame:
    """Add an ``old`` struct with the stored values of the same columns, or null for a new key."""
    stored_df = warehouse.read_merged(name, [key], changes_df.schema, among=changes_df)
    return changes_df.join(
        stored_df.select(key, struct(*changes_df.columns).alias("old")), key, "left"
    )


def _apply_batch(warehouse: Warehouse, batch_df: DataFrame, tag: str) -> None:
    latest_df = last_per_key(batch_df, [PERSON_ID], ["recency"])
    updates_df = _with_previous_values(
        warehouse, _PEOPLE_TABLE, latest_df, PERSON_ID
    ).filter("old IS NULL OR recency > old.recency")
    moves_df = warehouse.upsert(
        _PEOPLE_TABLE,
        updates_df.selectExpr(*latest_df.columns, "old.key AS old_key"),
        [PERSON_ID],
        tag=tag,
    )

    # Include every key in the batch, so an address counts as vacated even if its record was superseded before it arrived.
    deltas_df = moves_df.selectExpr(
        "stack(2, key, 1, old_key, -1) AS (key, step)"
    ).union(batch_df.selectExpr("key", "0"))
    net_deltas_df = (
        deltas_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.sum("step").alias("n_people"))
    )
    occupancy_df = _with_previous_values(
        warehouse, _KEYS_TABLE, net_deltas_df, "key"
    ).selectExpr(
        "key",
        "n_people + coalesce(old.n_people, 0) AS n_people",
        "old.n_people AS n_before",
    )
    changed_keys_df = warehouse.upsert(
        _KEYS_TABLE, occupancy_df.filter("NOT n_people <=> n_before"), ["key"], tag=tag
    )

    if warehouse.latest(_COUNTS_TABLE).tag != tag:
        metric_deltas_df = changed_keys_df.join(
            warehouse.read_among(_ADDRESSES_TABLE, ["key"], changed_keys_df), "key"
        ).selectExpr(
            "oa_postcode",
            "0 AS n_addresses",
            "int(n_people = 0) - int(coalesce(n_before, 0) = 0) AS n_without",
            "int(n_people = 0) - int(n_before <=> 0) AS n_left",
        )
        warehouse.replace(
            _COUNTS_TABLE,
            _sum_by_zip(warehouse.read(_COUNTS_TABLE).unionByName(metric_deltas_df)),
            tag=tag,
        )


def _sum_by_zip(rows: DataFrame) -> DataFrame:
    return rows.groupBy("oa_postcode").agg(
        *(F.sum(column).alias(column) for column in _METRIC_COLUMNS)
    )


def stream_addresses_without_voters(
    spark: SparkSession, data_dir: str, inbox: Inbox, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain per-ZIP counts of selected addresses, those with no current voter, and the subset that were vacated.

    Each person counts only at the address key of their latest record. Addresses are snapshotted on the first run.
    """
    run = PipelineRun(spark, data_dir, settings)
    warehouse = run.warehouse
    if not warehouse.exists(_COUNTS_TABLE):
        keyed_df = run.selected_addresses.selectExpr(
            "upper(oa_street_address) AS key", "oa_postcode"
        )
        addresses_df = run.store(_ADDRESSES_TABLE, keyed_df)
        run.store(
            _COUNTS_TABLE,
            _sum_by_zip(
                addresses_df.selectExpr(
                    "*", "1 AS n_addresses", "1 AS n_without", "0 AS n_left"
                )
            ),
        )
    records_df = read_keyed_voter_stream(run, inbox).select(
        PERSON_ID,
        struct(*RECENCY_ORDER).alias("recency"),
        col("vf_street_address").alias("key"),
    )
    await_queries(
        inbox.start(
            records_df,
            warehouse,
            "occupancy",
            lambda batch_df, tag: _apply_batch(warehouse, batch_df, tag),
        )
    )
    return warehouse.read(_COUNTS_TABLE)
