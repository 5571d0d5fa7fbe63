"""End-to-end pipeline tests on a synthetic street whose addresses cover the different outcomes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollgap import Settings, cli
from rollgap.plans import homes
from rollgap.plans.all_stages import run_all_stages
from rollgap.plans.voters import voter_households
from rollgap.sources.inputs import SchemaError
from rollgap.sources.warehouse import Warehouse
from tests.tables import (
    make_address,
    answer,
    read_report,
    collect_sorted,
    make_voter,
    write_inputs,
)


def make_house(number, street="MAPLE ST", **overrides):
    return make_address(number, str(number), street, -97.75 + number / 1000) | overrides


EXPECTED_OUTCOMES = [
    ("invalid", make_house(0)),
    ("exact_match", make_house(1, "Maple St")),
    ("fuzzy_match", make_house(2)),
    ("near_voter", make_house(3)),
    ("not_residential", make_house(4)),
    ("inactive", make_house(5)),
    ("vacant", make_house(6)),
    ("unregistered", make_house(7, "N MAPLE ST")),
    ("unregistered", make_house(8, oa_postcode=None)),
    ("no_precinct", make_house(9, oa_lat=30.9)),
    ("outside_districts", make_house(10, oa_lon=-96.25)),
    ("outside_districts", make_house(11, oa_lon=None)),
    ("not_residential", make_house(12)),
    ("duplicate", make_house(8, row_id=13, oa_unit="B")),
    ("shorter_street", make_house(7, row_id=14)),
]
VOTERS = [
    make_voter(1, "1", "MAPLE"),
    make_voter(2, "2", "Maples"),
    make_voter(3, "3", "PRIVATE", "LN"),
    make_voter(4, None, None, None, None),
]
DIRECTORY = [
    answer(1, "3 PRIVATE LN", ss_lon=-97.747, ss_lat=30.25005),
    answer(2, "3 MAPLE ST"),
    answer(3, "4 MAPLE ST", "Commercial"),
    answer(4, "5 MAPLE ST", active="N"),
    answer(5, "6 MAPLE ST"),
    answer(6, "7 N MAPLE ST"),
    answer(7, "8 MAPLE ST", None, vacant=None, active=None),
    answer(8, "9 MAPLE ST"),
]
EXPECTED_COUNTS = {
    "boundaries": 5,
    "voters": 4,
    "raw_addresses": 15,
    "valid_addresses": 14,
    "distinct_addresses": 13,
    "prepared_addresses": 12,
    "selected_addresses": 10,
    "exact_pairs": 1,
    "leftover_addresses": 9,
    "leftover_voters": 3,
    "fuzzy_voters": 1,
    "voterless_addresses": 8,
    "located_voters": 4,
    "eligible_homes": 3,
    "unregistered_homes": 2,
    "clusters": 0,
    "heat_map_cells": 0,
}


@pytest.fixture
def town(tmp_path):
    return write_inputs(
        tmp_path / "data",
        address_points=[row for _, row in EXPECTED_OUTCOMES],
        voter_records=VOTERS,
        postal_directory=DIRECTORY,
        validation_cache=[("6 MAPLE ST 78701", "Residential", "Y", "Y")] * 2,
    )


def test_each_address_has_expected_outcome(spark, town):
    assert collect_sorted(homes.address_outcomes(spark, town), "row_id", "outcome") == [
        (row["row_id"], outcome) for outcome, row in EXPECTED_OUTCOMES
    ]


def test_cli_passes_options_to_main_job(spark, town, settings):
    Path(town, "geocode_cache.parquet").unlink()
    options = [
        "--data-dir",
        town,
        "--out-dir",
        settings.out_dir,
        "--mask-metres",
        "5",
        "--districts",
        "4810,4803",
    ]
    cli.main(["unregistered_homes", *options])
    assert collect_sorted(
        Warehouse(spark, settings.out_dir).read("results/unregistered_homes"), "row_id"
    ) == [(3,), (7,), (8,)]
    assert read_report(settings, "unregistered_homes") == {
        "located_voters": 4,
        "voter_addresses": 4,
        "homes": 3,
    }


def test_failed_run_resumes_and_completed_run_recomputes(
    spark, town, settings, monkeypatch
):
    warehouse = Warehouse(spark, settings.out_dir)
    original_replace = Warehouse.replace

    def replace_or_fail(self, name, df, **options):
        if name == "eligible_homes":
            self.publish(
                name,
                lambda path: (df.limit(1).write.parquet(path), 1 / 0),
                **{"tag": options["tag"]}
            )
        return original_replace(self, name, df, **options)

    def count_versions():
        return [
            len(warehouse.versions(name))
            for name in ("prepared_addresses", "eligible_homes", "heat_map_cells")
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "replace", replace_or_fail)
        run_all_stages(spark, town, settings)
    assert count_versions() == [1, 0, 0]
    voter_households(spark, town, settings)

    assert (
        dict(collect_sorted(run_all_stages(spark, town, settings))) == EXPECTED_COUNTS
    )
    assert count_versions() == [1, 1, 1]

    caches_before = [
        collect_sorted(warehouse.read(name))
        for name in ("validation_cache", "geocode_cache")
    ]
    assert (
        dict(
            collect_sorted(
                run_all_stages(spark, town, replace(settings, heat_map=False))
            )
        )
        == EXPECTED_COUNTS
    )
    assert count_versions() == [2, 2, 1]
    assert [
        collect_sorted(warehouse.read(name))
        for name in ("validation_cache", "geocode_cache")
    ] == caches_before


def test_resume_ignores_tables_built_with_different_settings(spark, town, settings):
    assert homes.eligible_homes(spark, town, settings).count() == 3
    assert (
        homes.eligible_homes(
            spark, town, replace(settings, resume=True, mask_metres=5.0)
        ).count()
        == 4
    )


def test_invalid_inputs_are_rejected_before_any_stage_runs(spark, town, settings):
    voters_path = Path(town, "voter_records.parquet")
    pq.write_table(pq.read_table(voters_path).drop_columns("vf_zip5"), voters_path)
    Path(town, "county_codes.parquet").unlink()
    with pytest.raises(
        SchemaError,
        match="vf_zip5 must be string but is missing.*county_codes.parquet is missing",
    ):
        run_all_stages(spark, town, settings)
    assert [path.name for path in Path(settings.out_dir).iterdir()] == ["runs"]


def test_empty_inputs_produce_zero_row_counts(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, zip_areas=[], district_areas=[], precinct_areas=[], county_codes=[]
    )
    assert dict(collect_sorted(run_all_stages(spark, data_dir))) == dict.fromkeys(
        EXPECTED_COUNTS, 0
    )


def test_invalid_settings_are_rejected():
    for overrides in (
        {"threshold": 0},
        {"mask_metres": -1},
        {"min_cluster_size": 1},
        {"grid_rows": 0},
    ):
        with pytest.raises(ValueError):
            Settings(**overrides)
