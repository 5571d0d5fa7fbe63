"""The resumable end-to-end pipeline, from raw inputs to clusters and heat map."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollgap.plans.addresses import ADDRESS_TABLES
from rollgap.plans.boundaries import BOUNDARY_TABLES
from rollgap.plans.clusters import export_labelled_homes
from rollgap.plans.heat_maps import store_heat_map
from rollgap.plans.matching import EXACT_TABLES, FUZZY_TABLES, LOCATED_TABLES
from rollgap.plans.run import PipelineRun
from rollgap.plans.stages import open_warehouse
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.schemas import SCHEMAS

STAGE_COUNTS_TABLE = "stage_counts"

_JOB_NAME = "all_stages"

SEARCH_TABLES = (
    *BOUNDARY_TABLES,
    "prepared_voters",
    "voter_addresses",
    *ADDRESS_TABLES,
    "key_matches",
    *EXACT_TABLES,
    *FUZZY_TABLES,
    "placements",
    *LOCATED_TABLES,
    "masked_addresses",
    "eligible_homes",
    "unregistered_homes",
)
TABLES = (*SEARCH_TABLES, "labelled_homes", "clusters")

_COUNTED_TABLES = (
    "raw_addresses",
    *ADDRESS_TABLES,
    *EXACT_TABLES,
    "fuzzy_voters",
    "voterless_addresses",
    "located_voters",
    "eligible_homes",
    "unregistered_homes",
    "clusters",
)


def _is_last_run_incomplete(spark: SparkSession, settings: Settings) -> bool:
    warehouse = open_warehouse(spark, settings)
    started_tags = [
        run.tag for run in warehouse.versions("runs") if run.tag.endswith(_JOB_NAME)
    ]
    return bool(started_tags) and all(
        finished.tag != started_tags[-1]
        for finished in warehouse.versions(STAGE_COUNTS_TABLE)
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every stage (boundaries, voters, addresses, linkage, clusters, heat map) and record its row count.

    Inputs are validated up front. An interrupted run resumes with its unfinished tables, provided the inputs and
    parameters are unchanged. After a completed run, a new one overwrites all tables but keeps the caches.
    """
    tables = (*TABLES, "heat_map_cells") if settings.heat_map else TABLES
    resume = settings.resume or _is_last_run_incomplete(spark, settings)
    run = PipelineRun(
        spark, data_dir, replace(settings, resume=resume), tables, _JOB_NAME
    )
    unused_inputs = (
        {"match_reviews", "postal_directory"} if settings.service else {"match_reviews"}
    )
    run.inputs.check(name for name in SCHEMAS if name not in unused_inputs)

    run.store_kept()
    export_labelled_homes(run)
    if settings.heat_map:
        store_heat_map(run)
    counts = {
        "boundaries": sum(run.counts(*BOUNDARY_TABLES).values()),
        "voters": run.figures("prepared_voters")["n_rows"],
        **run.counts(*_COUNTED_TABLES),
        "heat_map_cells": (
            run.figures("heat_map_cells")["n_rows"] if settings.heat_map else 0
        ),
    }
    counts_df = spark.createDataFrame(
        pa.table({"stage": list(counts), "n": list(counts.values())})
    )
    return run.store(STAGE_COUNTS_TABLE, counts_df.coalesce(1))
