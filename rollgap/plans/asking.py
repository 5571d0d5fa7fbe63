"""Jobs that query stored search results, by address lookup or with SQL."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from rollgap.functions.sql_functions import create_functions
from rollgap.operators.voters import PERSON_ID, VOTER_ADDRESS_KEY, with_voter_keys
from rollgap.plans.all_stages import SEARCH_TABLES
from rollgap.plans.deliveries import account_for
from rollgap.plans.run import PipelineRun
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.deliveries import read_voter_delivery
from rollgap.sources.warehouse import Warehouse

REGISTER_TABLE = "address_register"

_REGISTER_KEY = ["upper(oa_street_address)"]

STREET_COVERAGE_SQL = """
WITH addresses AS (
    SELECT row_id, oa_postcode, address_rewrites(upper(oa_street)) AS street, to_metres(oa_lon, oa_lat) AS point
    FROM selected_addresses
), streets AS (
    SELECT oa_postcode, street, count(*) AS n_addresses,
           min(point.x) AS min_x, min(point.y) AS min_y, max(point.x) AS max_x, max(point.y) AS max_y
    FROM addresses
    GROUP BY oa_postcode, street
), found AS (
    SELECT row_id, vf_voter_file_vanid AS person, NULL AS home FROM located_voters
    UNION ALL
    SELECT row_id, NULL, row_id FROM unregistered_homes
), tallies AS (
    SELECT oa_postcode, street, count(person) AS n_people, count(home) AS n_unregistered
    FROM (SELECT DISTINCT oa_postcode, street, person, home FROM addresses JOIN found USING (row_id))
    GROUP BY oa_postcode, street
)
SELECT oa_postcode, street, n_addresses, coalesce(n_people, 0) AS n_people,
       coalesce(n_unregistered, 0) AS n_unregistered, min_x, min_y, max_x, max_y
FROM streets LEFT JOIN tallies USING (oa_postcode, street)
"""


def store_register(run: PipelineRun) -> None:
    """Overwrite the register with each clean address's ``outcome``, ``n_people`` and, if unregistered, first precinct."""
    outcomes = run.outcomes(
        run.prepared_addresses.select("row_id", "oa_street_address")
    )
    residents = run.keyed_voters.join(
        run.placements.filter("row_id IS NOT NULL"), VOTER_ADDRESS_KEY
    )
    resident_counts = residents.groupBy("row_id").agg(
        count_distinct(PERSON_ID).alias("n_people")
    )
    precincts = run.unregistered_homes.groupBy("row_id").agg(
        F.min("cntyvtd").alias("cntyvtd")
    )
    run.store(
        REGISTER_TABLE,
        outcomes.join(resident_counts, "row_id", "left")
        .join(precincts, "row_id", "left")
        .fillna(0, "n_people"),
    )
    run.warehouse.lay_out(REGISTER_TABLE, _REGISTER_KEY)


def find_addresses(warehouse: Warehouse, keys: DataFrame | Iterable[str]) -> DataFrame:
    """Look up address keys in the stored register, given as strings or as the first column of a DataFrame.

    A key matches every entry whose upper-cased key equals it; unmatched keys get the ``outcome`` ``unknown``.
    ``n_requests`` counts the key's occurrences in the input. Only register ranges that cover the keys are read.
    """
    if not isinstance(keys, DataFrame):
        keys = warehouse.spark.createDataFrame(
            pa.table({"key": pa.array(keys, pa.string())})
        )
    requests = keys.groupBy(keys[0].alias("lookup_key")).agg(
        count("*").alias("n_requests")
    )
    entries = warehouse.read_among(
        REGISTER_TABLE, _REGISTER_KEY, requests, ["lookup_key"]
    )
    results = requests.join(
        entries, expr(f"lookup_key = {_REGISTER_KEY[0]}"), "left"
    ).fillna("unknown", "outcome")
    return results.select(
        "lookup_key",
        "row_id",
        "n_requests",
        "oa_street_address",
        "outcome",
        "n_people",
        "cntyvtd",
    )


def look_up_addresses(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the address register, then look up the addresses from the voter files in ``folder``.

    The result shows which new registrations are at a previously unregistered home or an unknown address. With
    ``resume``, a stored register is reused without rerunning the search; ``find_addresses`` does this for any keys.
    """
    run = PipelineRun(
        spark,
        data_dir,
        settings,
        keep=["selected_addresses", "placements", "judged_addresses"],
    )
    if not (settings.resume and run.is_current(REGISTER_TABLE)):
        store_register(run)
    delivery = read_voter_delivery(spark, folder)
    account_for(run.warehouse, "looked_up_voters", delivery)
    return find_addresses(
        run.warehouse,
        with_voter_keys(delivery.rows, run.rules).select("vf_street_address"),
    )


def query_stored_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    statement: str = STREET_COVERAGE_SQL,
) -> DataFrame:
    """Run a SQL statement against the stored stages. The default counts addresses, people and homes per street.

    Every table in the output directory, including caches, is registered as a view. Key and coordinate rules are SQL
    functions: address_key, voter_key, address_rewrites, voter_rewrites, precinct_key, key_street, key_zip, to_metres
    and to_degrees. Existing stages are read as last written; only missing ones are built first.
    """
    run = PipelineRun(
        spark, data_dir, replace(settings, resume=True), keep=SEARCH_TABLES
    )
    run.need(*(name for name in SEARCH_TABLES if not run.warehouse.exists(name)))
    run.warehouse.create_views()
    create_functions(spark, run.rules)
    return spark.sql(statement)
