"""Streaming job tests. Recovery tests fail a stream between writing a micro-batch and committing it, then restart it."""

from datetime import date, datetime, timezone
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollgap import Settings
from rollgap.sources.warehouse import Warehouse
from rollgap.streaming import voters
from rollgap.streaming.addresses import stream_address_dedupe
from rollgap.streaming.arrivals import Inbox, await_queries
from rollgap.streaming.occupancy import stream_addresses_without_voters
from tests.tables import (
    make_address,
    answer,
    costs,
    get_executed_plan,
    collect_sorted,
    make_voter,
    write_inputs,
    write_table,
)


def make_voter_record(record_id, voter_id, house_number, day, **overrides):
    updated_at = day and datetime(2024, 1, day, 23, 30, tzinfo=timezone.utc)
    return make_voter(
        record_id,
        house_number,
        "Oak",
        vf_voter_file_vanid=voter_id,
        updated_at=updated_at,
        **overrides,
    )


MICRO_BATCHES = [
    [
        make_voter_record(1, "ann", "1", 7),
        make_voter_record(2, "bo", "2", 9),
        make_voter_record(3, "cy", "9", None),
    ],
    [
        make_voter_record(4, "ann", "2", 8),
        make_voter_record(5, "bo", "3", 2),
        make_voter_record(6, "bo", "2", 9),
    ],
    [
        make_voter_record(7, "cy", "9", 10, vf_countyname="Nowhere"),
        make_voter_record(8, "ann", "1", 7),
    ],
]


@pytest.fixture
def run_with_a_stop(spark, tmp_path, settings, monkeypatch):
    addresses = [make_address(n, str(n), "OAK ST", -97.5) for n in (1, 2, 3, 4)] + [
        make_address(0, "2", "Oak St", -97.25)
    ]
    cached = [("1 OAK ST 78701", "invalid")]
    data_dir = write_inputs(
        tmp_path / "data",
        address_points=addresses,
        geocode_cache=cached,
        postal_directory=[answer(1, "2 OAK ST")],
    )
    source = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
    original_publish = Warehouse.publish

    def publish_then_fail(warehouse, name, write, **options):
        path = original_publish(warehouse, name, write, **options)
        if options.get("tag") == "batch-1" or len(warehouse.versions(name)) == 3:
            raise RuntimeError("power cut")
        return path

    def run(job, table="voter_records", batches=MICRO_BATCHES):
        for batch_id, rows in enumerate(batches[:-1]):
            write_table(Path(source.folder) / f"{batch_id}.parquet", table, rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Warehouse, "publish", publish_then_fail)
            job(spark, data_dir, source, settings)
        write_table(Path(source.folder) / "last.parquet", table, batches[-1])
        return job(spark, data_dir, source, settings)

    return run


def test_dedupe_keeps_lowest_row_id_even_if_it_arrives_last(run_with_a_stop):
    batches = [
        [make_address(7, "1", "MC NEIL", -97.5), make_address(8, "0", "NONE", -97.5)],
        [
            make_address(9, "1", "MCNEIL", -97.75, postcode=None),
            make_address(5, "2", "ELM", None, postcode=None),
        ],
        [make_address(3, "1", "MCNEIL", -97.25)],
    ]
    assert collect_sorted(
        run_with_a_stop(stream_address_dedupe, "address_points", batches)
    ) == [
        ("1 MCNEIL 78701", 3, "78701", -97.25, 30.25, 3),
        ("2 ELM ", 5, "", None, 30.25, 1),
    ]


def test_late_record_does_not_overwrite_newer_record(run_with_a_stop, settings):
    voters_df = run_with_a_stop(voters.stream_current_voters)
    assert collect_sorted(
        voters_df, "vf_voter_file_vanid", "record_id", "vf_cntyvtd", "n_records"
    ) == [
        ("ann", 4, "70001", 3),
        ("bo", 6, "70001", 3),
        ("cy", 7, None, 2),
    ]
    assert any(
        Path(settings.out_dir).glob("checkpoints/current_voters/state/*/*/*.changelog")
    )


def test_stateless_micro_batches_use_aqe(spark, tmp_path, settings):
    source, plans = Inbox(str(tmp_path / "inbox")), []
    write_table(Path(source.folder) / "0.parquet", "voter_records", MICRO_BATCHES[0])

    def capture_plan(batch_df, _):
        plans.append(
            get_executed_plan(
                batch_df.join(
                    spark.range(9).toDF("record_id").hint("merge"), "record_id"
                )
            )
        )

    await_queries(
        source.start(
            source.read(spark, "voter_records"),
            Warehouse(spark, settings.out_dir),
            "plans",
            capture_plan,
        )
    )
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_each_record_is_matched_or_queued_exactly_once(
    run_with_a_stop, spark, settings
):
    matched = collect_sorted(
        run_with_a_stop(voters.stream_voter_matching),
        "record_id",
        "n_addresses",
        "row_id",
    )
    assert matched == [
        (1, 1, 1),
        (2, 2, 0),
        (3, 0, None),
        (4, 2, 0),
        (5, 1, 3),
        (6, 2, 0),
        (7, 0, None),
        (8, 1, 1),
    ]
    assert collect_sorted(
        Warehouse(spark, settings.out_dir).read("fuzzy_queue"), "record_id"
    ) == [(3,), (7,)]


def test_each_key_is_geocoded_once(run_with_a_stop):
    assert collect_sorted(
        run_with_a_stop(voters.stream_geocode_cache),
        "vf_street_address",
        "residential",
        "looked_up",
    ) == [
        ("1 OAK ST 78701", "invalid", False),
        ("2 OAK ST 78701", "Residential", True),
        ("3 OAK ST 78701", "invalid", True),
        ("9 OAK ST 78701", "invalid", True),
    ]


def test_precinct_activity_deduplicates_changes_and_counts_by_event_week(
    run_with_a_stop, spark, settings
):
    weekly_df = run_with_a_stop(voters.stream_precinct_activity).selectExpr(
        "week_start", "n_changes", "day(last_change)"
    )
    assert collect_sorted(weekly_df) == [
        (date(2024, 1, 1), 2, 7),
        (date(2024, 1, 8), 2, 9),
    ]
    quarantined_df = Warehouse(spark, settings.out_dir).read(
        "quarantine/uncountable_changes"
    )
    assert collect_sorted(quarantined_df, "record_id") == [(3,), (7,)]


def test_address_becomes_voterless_after_voter_moves(run_with_a_stop):
    assert collect_sorted(run_with_a_stop(stream_addresses_without_voters)) == [
        ("78701", 5, 3, 2)
    ]


@pytest.mark.parametrize(
    "job", [voters.stream_geocode_cache, voters.stream_voter_matching]
)
def test_bytes_read_per_batch_stay_bounded_when_tables_grow_tenfold(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("rollgap.sources.key_ranges.RANGE_BYTES", 100_000)
    bytes_read = []
    for n_rows in (4000, 40_000):
        streets = [
            "OAK ST",
            *(sha256(str(n).encode()).hexdigest().upper() for n in range(1, n_rows)),
        ]
        data_dir = write_inputs(
            tmp_path / f"data{n_rows}",
            address_points=[
                make_address(n, str(n + 1), street, -97.5)
                for n, street in enumerate(streets)
            ],
            geocode_cache=[(f"9 {street} 78701", "invalid") for street in streets],
            postal_directory=[
                answer(n, f"2 {street}") for n, street in enumerate(streets)
            ],
        )
        source = Inbox(str(tmp_path / f"inbox{n_rows}"))
        settings = Settings(str(tmp_path / f"out{n_rows}"))
        for batch_id, rows in enumerate(MICRO_BATCHES[:2]):
            write_table(
                Path(source.folder) / f"{batch_id}.parquet", "voter_records", rows
            )
            with costs(spark) as metrics:
                job(spark, data_dir, source, settings)
        bytes_read.append(metrics.bytes_read)
    assert 0 < bytes_read[1] < 2 * bytes_read[0]
