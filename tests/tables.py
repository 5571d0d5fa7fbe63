"""Helpers for building small test tables. All addresses, people and boundaries are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollgap import Settings
from rollgap.sources.schemas import SCHEMAS, schema_ddl


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def costs(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure Spark jobs and file reads across all session threads. Sets ``n_jobs`` and ``bytes_read`` on exit."""

    def read_counters() -> tuple[int, int]:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return spark._jsc.sc().dagScheduler().numTotalJobs(), sum(
            stats.getBytesRead() for stats in fs_stats
        )

    # Disable vectored reads because they bypass the Hadoop FileSystem statistics.
    vectored_io_key = "parquet.hadoop.vectored.io.enabled"
    metrics = SimpleNamespace()
    spark.conf.set(vectored_io_key, "false")
    baseline = read_counters()
    try:
        yield metrics
    finally:
        spark.conf.unset(vectored_io_key)
    metrics.n_jobs, metrics.bytes_read = (
        after - before for after, before in zip(read_counters(), baseline)
    )


def make_points_df(spark: SparkSession, xy, first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    return make_df(spark, "id long, x double, y double", rows)


def ring(*vertices) -> list[tuple[float, float]]:
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def rectangle(west, south, east, north) -> list[tuple[float, float]]:
    return ring((west, south), (east, south), (east, north), (west, north))


def make_address(
    row_id: int, number, street, lon, lat=30.25, postcode="78701", **overrides
) -> dict:
    fields = {
        "oa_number": number,
        "oa_street": street,
        "oa_lon": lon,
        "oa_lat": lat,
        "oa_postcode": postcode,
    }
    return {"row_id": row_id, "source_file": "county.csv", **fields, **overrides}


def make_voter(
    record_id: int, number, name, kind="ST", zip5="78701", **overrides
) -> dict:
    fields = {
        "vf_streetno": number,
        "vf_streetname": name,
        "vf_streettype": kind,
        "vf_zip5": zip5,
    }
    defaults = {
        "source_file": "voters.txt",
        "vf_countyname": "Lakeland",
        "vf_precinctname": "1",
    }
    return {
        "record_id": record_id,
        "vf_voter_file_vanid": f"p{record_id}",
        **defaults,
        **fields,
        **overrides,
    }


def answer(entry_id: int, street: str, residential="Residential", **overrides) -> dict:
    defaults = {
        "zipcode": "78701",
        "candidate_index": 0,
        "residential": residential,
        "vacant": "N",
        "active": "Y",
    }
    return {"entry_id": entry_id, "street": street, **defaults, **overrides}


BOUNDARIES = {
    "zip_areas": [
        ("78701", [[rectangle(-98, 30, -97, 31)]]),
        ("78702", [[rectangle(-97, 30, -96, 31)]]),
    ],
    "district_areas": [
        ("4810", [[rectangle(-98, 30, -96.5, 31)]]),
        ("4803", [[rectangle(-96.5, 30, -96, 31)]]),
    ],
    "precinct_areas": [
        ("70001", [[rectangle(1_200_000, 890_000, 1_230_000, 910_000)]])
    ],
    "county_codes": [("Lakeland", "7")],
}


def write_table(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema_ddl(table), rows), path)


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables default to ``BOUNDARIES`` or empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, {**BOUNDARIES, **tables}.get(name, [])
        )
    return str(folder)


def read_report(settings: Settings, name: str) -> dict:
    return json.loads(
        max(Path(settings.out_dir).glob(f"reports/{name}/*/part.json")).read_text()
    )


def get_parquet_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs of the local Parquet files that ``df`` reads."""
    footers = (pq.read_metadata(name) for name in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }
