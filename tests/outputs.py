"""Checks for the side outputs that jobs write in addition to their returned rows. Each is named after its job."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from rollgap.sources.warehouse import Warehouse
from tests.plain_sql import ReferenceSql, assert_same_table
from tests.tables import collect_sorted


def _latest_version_dir(warehouse: Warehouse, name: str) -> Path:
    return Path(warehouse.latest(name).path.removeprefix("file:"))


def _read_features(warehouse: Warehouse, name: str) -> list[dict]:
    parts = _latest_version_dir(warehouse, name).glob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def _assert_bounds(warehouse: Warehouse, reference: ReferenceSql, name: str) -> None:
    homes = reference.table("eligible_homes").to_pandas()
    extent = {"west": homes.oa_lon.min(), "east": homes.oa_lon.max()}
    extent |= {
        "south": homes.oa_lat.min(),
        "north": homes.oa_lat.max(),
        "n_rows": 1000,
        "n_cols": 1500,
    }
    assert (
        json.loads((_latest_version_dir(warehouse, name) / "part.json").read_text())
        == extent
    )


def unregistered_heat_map(warehouse: Warehouse, reference: ReferenceSql) -> None:
    _assert_bounds(warehouse, reference, "heat_map_bounds")


def heat_map_overlay(warehouse: Warehouse, reference: ReferenceSql) -> None:
    _assert_bounds(warehouse, reference, "overlay/bounds")
    districts = _read_features(warehouse, "overlay/districts")
    assert sorted(feature["properties"]["feature_id"] for feature in districts) == [
        "4810",
        "4821",
        "4825",
    ]
    assert all(
        feature["geometry"]["type"] in ("Polygon", "MultiPolygon")
        for feature in districts
    )


def cluster_outlines(warehouse: Warehouse, reference: ReferenceSql) -> None:
    homes = set(
        collect_sorted(
            warehouse.read("labelled_homes").where("hdb_labels != -1"),
            "hdb_labels",
            "oa_lon",
            "oa_lat",
        )
    )
    outlines = {
        f["properties"]["hdb_labels"]: f["geometry"]
        for f in _read_features(warehouse, "geojson/cluster_outlines")
    }
    assert set(outlines) == {label for label, *_ in homes}
    for label, outline in outlines.items():
        if outline["type"] == "Polygon":
            (ring,) = outline["coordinates"]
            assert (
                ring[0] == ring[-1] and {(label, *vertex) for vertex in ring} <= homes
            )


def home_map_tiles(warehouse: Warehouse, reference: ReferenceSql) -> None:
    partition_dirs = {
        path.parent.name
        for path in _latest_version_dir(warehouse, "home_map_tiles").glob("*/*.parquet")
    }
    assert partition_dirs == {f"zoom={zoom}" for zoom in range(7, 17)}


def canvass_turfs(warehouse: Warehouse, reference: ReferenceSql) -> None:
    homes = (
        warehouse.read("turf_homes")
        .toPandas()
        .merge(reference.table("unregistered_homes").to_pandas())
    )
    turfs = homes.groupby(["cntyvtd", "turf_no"])
    expected = [
        pytest.approx((*key, turf.x.mean(), turf.y.mean(), len(turf)))
        for key, turf in turfs
    ]
    assert collect_sorted(warehouse.read("turfs")) == expected


def prepare_voters(warehouse: Warehouse, reference: ReferenceSql) -> None:
    expected = reference.query(
        "SELECT source_file, count(*) AS n_rows FROM voter_records GROUP BY ALL"
    )
    assert_same_table(warehouse.read("reports/voters_per_file").toArrow(), expected)


def _assert_quarantined(
    warehouse: Warehouse, reference: ReferenceSql, name: str, valid_predicate: str
) -> None:
    expected = reference.query(
        f"SELECT row_id FROM address_points WHERE ({valid_predicate}) IS NOT TRUE"
    )
    assert expected.num_rows
    assert_same_table(
        warehouse.read(f"quarantine/{name}").select("row_id").toArrow(), expected
    )


def profile_address_files(warehouse: Warehouse, reference: ReferenceSql) -> None:
    _assert_quarantined(
        warehouse,
        reference,
        "invalid_addresses",
        "oa_number NOT IN ('', '0') AND oa_street != ''",
    )


def store_and_search_points(warehouse: Warehouse, reference: ReferenceSql) -> None:
    _assert_quarantined(
        warehouse,
        reference,
        "unusable_points",
        "abs(oa_lon) <= 180 AND abs(oa_lat) < 90",
    )
