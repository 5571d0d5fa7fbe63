import threading
import time
import uuid
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from rollgap.operators.lookups import directory_provider, look_up
from rollgap.runtime import for_each_partition
from rollgap.sources.lookup_cache import LookupCache
from rollgap.sources.schemas import schema_ddl
from rollgap.sources.service import (
    FAILED_REQUESTS,
    Answer,
    ServiceCaller,
    Request,
    ServiceConfig,
    ServiceUnavailableError,
    ServiceProvider,
    ThrottledError,
)
from rollgap.sources.warehouse import Warehouse
from tests.shuffles import find_shuffles_with_columns, without_broadcasts
from tests.tables import answer, make_df, collect_sorted


def keys(spark, *addresses):
    return make_df(
        spark, "oa_street_address string", [(address,) for address in addresses]
    )


def make_directory_provider(spark, *entries):
    return directory_provider(make_df(spark, schema_ddl("postal_directory"), entries))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.out_dir)


def test_lookup_returns_top_ranked_candidate_unchanged(spark):
    provider = make_directory_provider(
        spark,
        answer(1, "1 OAK ST", candidate_index=1),
        answer(3, "1 OAK ST", "Commercial"),
        answer(2, "1 OAK ST", None),
    )
    result_df = look_up(
        keys(spark, "1 Oak St 78701", "1 OAK ST 78702", ""),
        "oa_street_address",
        provider,
    )
    assert collect_sorted(result_df, "oa_street_address", "residential", "active") == [
        ("", "invalid", None),
        ("1 OAK ST 78702", "invalid", None),
        ("1 Oak St 78701", None, "Y"),
    ]


def test_refresh_adds_only_uncached_keys(spark, warehouse):
    seed_df = make_df(
        spark, schema_ddl("validation_cache"), [("1 A 78701", "invalid")] * 2
    )
    provider = make_directory_provider(
        spark, answer(1, "1 A"), answer(2, "2 B", ss_lon=-97.0, ss_lat=30.0)
    )
    keys_df = keys(spark, "1 A 78701", "2 B 78701", "2 B 78701")
    assert (
        LookupCache(warehouse, "validation_cache", seed_df)
        .refresh(keys_df, provider, "first")
        .count()
        == 1
    )
    cache = LookupCache(warehouse, "validation_cache", seed_df)
    assert cache.refresh(keys_df, provider, "second").isEmpty()
    assert collect_sorted(
        cache.read(), "street", "zipcode", "residential", "geom", "added_by"
    ) == [
        ("1 A", "78701", "invalid", None, None),
        ("2 B", "78701", "Residential", (-97, 30), "first"),
    ]


def test_renew_updates_entries_only_when_status_changes(spark, warehouse):
    cached = [
        ("1 A 78701", "Residential", "N", "Y", 1.0),
        ("2 B 78701", "", "N", "Y", 1.0),
        ("3 C 78701", "invalid"),
    ]
    cache = LookupCache(
        warehouse,
        "validation_cache",
        make_df(spark, schema_ddl("validation_cache"), cached),
    )
    provider = make_directory_provider(
        spark, answer(1, "1 A", ss_lon=2.0), answer(2, "2 B", None, ss_lon=2.0)
    )
    assert collect_sorted(
        cache.renew(provider).filter("changed"), "oa_street_address"
    ) == [("2 B 78701",)]
    stored = collect_sorted(cache.read(), "street", "residential", "ss_lon")
    assert stored == [
        ("1 A", "Residential", 1),
        ("2 B", None, 2),
        ("3 C", "invalid", None),
    ]
    assert cache.renew(provider).filter("changed").isEmpty()


def make_recording_service(log_dir: Path, **options) -> ServiceConfig:
    """Build a fake service that logs every call and every successful request to ``log_dir``.

    Each client's first call fails if it has more than one request. A call also fails if any of its streets is
    listed in the ``refused`` file, or sorts at or after a street in the ``down`` file.
    """

    def read_streets(filename):
        return (
            (log_dir / filename).read_text().splitlines()
            if (log_dir / filename).exists()
            else []
        )

    def connect():
        calls = []

        def client(requests):
            streets = [request.street for request in requests]
            calls.append(streets)
            (log_dir / f"{time.time():.6f}-{uuid.uuid4().hex}.call").write_text(
                "\n".join(streets)
            )
            if (len(calls) == 1 < len(streets)) or any(
                max(streets) >= cutoff for cutoff in read_streets("down")
            ):
                raise ConnectionError("the service is down")
            if set(streets) & set(read_streets("refused")):
                raise ValueError("a request is malformed")
            (log_dir / f"{uuid.uuid4()}.bill").write_text("\n".join(streets))
            return [
                (
                    None
                    if street == "13 A"
                    else Answer("Residential", "N", "Y", -97.0, 30.0)
                )
                for street in streets
            ]

        return client

    return ServiceConfig(
        connect,
        **{
            "concurrency": 1,
            "batch_size": 7,
            "attempts": 2,
            "backoff_seconds": 0,
            **options,
        },
    )


def read_recorded_calls(log_dir: Path, extension: str = "bill") -> Counter:
    return Counter(
        line
        for path in log_dir.glob(f"*.{extension}")
        for line in path.read_text().splitlines()
    )


def test_each_request_is_billed_once_across_an_outage(spark, warehouse, tmp_path):
    keys_df = keys(
        spark, *(f"{number} {street} 78701" for number in range(100) for street in "Aa")
    )
    cache = LookupCache(warehouse, "validation_cache")
    (tmp_path / "down").write_text("77 A")
    with pytest.raises(Exception, match="the service is down"):
        cache.refresh(
            keys_df,
            ServiceProvider(make_recording_service(tmp_path), warehouse),
            "first",
        )
    assert cache.read().isEmpty() and 0 < len(read_recorded_calls(tmp_path)) < 100

    (tmp_path / "down").unlink()
    cache.refresh(
        keys_df, ServiceProvider(make_recording_service(tmp_path), warehouse), "second"
    )
    assert read_recorded_calls(tmp_path) == Counter(
        f"{number} A" for number in range(100)
    )
    assert collect_sorted(cache.read().groupBy("residential").count()) == [
        ("Residential", 198),
        ("invalid", 2),
    ]


def test_task_retry_skips_completed_requests(spark, warehouse, tmp_path, monkeypatch):
    def simulate_task_retry(df, action):
        def run_partially_then_retry(batches):
            all_batches = list(batches)
            action(batch.slice(0, 10) for batch in all_batches[:1])
            action(iter(all_batches))

        for_each_partition(df, run_partially_then_retry)

    monkeypatch.setattr(
        "rollgap.sources.service.for_each_partition", simulate_task_retry
    )
    keys_df = keys(spark, *(f"{number} B 78701" for number in range(30)))
    result_df = look_up(
        keys_df,
        "oa_street_address",
        ServiceProvider(make_recording_service(tmp_path), warehouse),
    )
    assert collect_sorted(result_df, "residential") == [("Residential",)] * 30
    assert read_recorded_calls(tmp_path) == Counter(
        f"{number} B" for number in range(30)
    )


def test_bad_request_is_isolated_by_bisection(tmp_path):
    (tmp_path / "refused").write_text("41")
    outcomes = list(
        ServiceCaller(make_recording_service(tmp_path), 0).ask(
            [Request(str(n), "") for n in range(128)]
        )
    )
    assert [
        n for n, outcome in enumerate(outcomes) if not isinstance(outcome, Answer)
    ] == [41] and len(outcomes) == 128
    assert len(list(tmp_path.glob("*.call"))) == 1 + 2 * 7 and set(
        read_recorded_calls(tmp_path).values()
    ) == {1}


EIGHT_REQUESTS = [Request(f"{number} F", "78701") for number in range(8)]


def make_scripted_caller(*responses, **options):
    """Return a caller backed by a stub service, and a log of its connections and batch sizes.

    The stub returns or raises each of ``responses`` in order, then returns no match for every later request.
    """
    response_iter, call_log = iter(responses), []

    def client(requests):
        call_log.append(len(requests))
        if isinstance(
            response := next(response_iter, [None] * len(requests)), Exception
        ):
            raise response
        return response

    def connect():
        call_log.append("connect")
        return client

    return ServiceCaller(ServiceConfig(connect, **options), 0), call_log


def test_throttled_call_backs_off_and_retries_full_batch(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    caller, call_log = make_scripted_caller(
        ThrottledError(30), ThrottledError(), ThrottledError()
    )
    assert list(caller.ask(EIGHT_REQUESTS)) == [None] * 8
    assert call_log == ["connect", 8, 8, 8, 8] and delays == [30, 2, 4]


@pytest.mark.parametrize("way", [ServiceCaller.ask, ServiceCaller.ask_again])
def test_persistent_throttling_is_an_outage_not_a_request_failure(way):
    caller, call_log = make_scripted_caller(
        *[ThrottledError()] * 9, outage_after=3, backoff_seconds=0
    )
    with pytest.raises(ServiceUnavailableError, match="throttled 3 times"):
        next(way(caller, EIGHT_REQUESTS))
    assert len(call_log) == 1 + 3


def test_per_request_errors_do_not_trigger_bisection():
    response = [ValueError("malformed"), *[None] * 7]
    caller, call_log = make_scripted_caller(response, response[:1] * 8, outage_after=8)
    assert list(caller.ask(EIGHT_REQUESTS)) == response and call_log == ["connect", 8]
    with pytest.raises(ServiceUnavailableError, match="8 requests in a row"):
        list(caller.ask(EIGHT_REQUESTS))


def test_caller_reconnects_before_failing_a_request():
    caller, call_log = make_scripted_caller(ConnectionResetError(), BrokenPipeError())
    assert list(caller.ask(EIGHT_REQUESTS)) == [None] * 8
    assert call_log == ["connect", 8, 4, "connect", 2, 2, 4]


def test_timed_out_request_is_recorded_as_failed(spark, warehouse):
    def connect():
        lock = threading.Lock()

        def client(requests):
            with lock:
                time.sleep(60 * (Request("5 G", "78701") in requests))
                return [None] * len(requests)

        return client

    service = ServiceConfig(
        connect, concurrency=1, batch_size=4, attempts=1, timeout_seconds=0.5
    )
    cache = LookupCache(warehouse, "validation_cache")
    keys_df = keys(spark, *(f"{n} G 78701" for n in range(9)))
    cache.refresh(keys_df, ServiceProvider(service, warehouse), "run")
    assert collect_sorted(cache.read(), "street") == [
        (f"{n} G",) for n in range(9) if n != 5
    ]
    failed = collect_sorted(warehouse.read(FAILED_REQUESTS), "street", "error")
    assert failed == [("5 G", "NoReply('no reply within 0.5 seconds')")]


def test_refresh_continues_past_failures_and_retries_only_failed_requests(
    spark, warehouse, tmp_path
):
    streets = [f"{number} C" for number in range(60)]
    cache = LookupCache(warehouse, "validation_cache")
    keys_df = keys(spark, *(f"{street} 78701" for street in streets))
    service = make_recording_service(tmp_path, outage_after=4)

    def refresh(rejected):
        (tmp_path / "refused").write_text("\n".join(rejected))
        calls_before = read_recorded_calls(tmp_path, "call")
        provider = ServiceProvider(service, warehouse)
        cache.refresh(keys_df, provider, "run")
        assert collect_sorted(cache.read(), "street") == sorted(
            (street,) for street in streets if street not in rejected
        )
        return read_recorded_calls(tmp_path, "call") - calls_before

    bad_streets = streets[::10]
    refresh(bad_streets)
    assert refresh(bad_streets[1:]) == Counter(bad_streets + bad_streets[1:])
    failed = collect_sorted(
        warehouse.read(FAILED_REQUESTS), "street", "n_failures", "error"
    )
    assert failed == [
        (street, 4, "ValueError('a request is malformed')")
        for street in bad_streets[1:]
    ]
    assert (
        refresh([]) == Counter(bad_streets[1:])
        and warehouse.read(FAILED_REQUESTS).isEmpty()
    )
    assert read_recorded_calls(tmp_path) == Counter(streets)


def test_failed_renewal_keeps_cached_value(spark, warehouse, tmp_path):
    seed_df = make_df(
        spark,
        schema_ddl("validation_cache"),
        [(f"{n} D 78701", "Commercial", "N", "Y") for n in (1, 2)],
    )
    (tmp_path / "refused").write_text("1 D")
    cache = LookupCache(warehouse, "validation_cache", seed_df)
    cache.renew(
        ServiceProvider(make_recording_service(tmp_path, attempts=1), warehouse)
    )
    assert collect_sorted(cache.read(), "street", "residential") == [
        ("1 D", "Commercial"),
        ("2 D", "Residential"),
    ]


def test_batch_retains_previous_failures_and_reads_errors_by_key(
    spark, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "refused").write_text("1 K\n3 K")
    provider = ServiceProvider(make_recording_service(tmp_path, attempts=1), warehouse)
    original_read = warehouse.read
    full_scans = []
    look_up(keys(spark, "1 K 78701", "2 K 78701"), "oa_street_address", provider)
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda name, *schema: full_scans.append(name) or original_read(name, *schema),
    )
    look_up(keys(spark, "3 K 78701", "4 K 78701"), "oa_street_address", provider)
    assert full_scans == [FAILED_REQUESTS]
    assert collect_sorted(original_read(FAILED_REQUESTS), "street", "n_failures") == [
        ("1 K", 1),
        ("3 K", 1),
    ]


def test_rate_limit_applies_across_all_clients(spark, warehouse, tmp_path):
    service = make_recording_service(
        tmp_path, concurrency=4, batch_size=1, calls_per_second=20.0
    )
    keys_df = keys(spark, *(f"{number} E 78701" for number in range(48)))
    assert (
        look_up(keys_df, "oa_street_address", ServiceProvider(service, warehouse))
        .filter("NOT failed")
        .count()
        == 48
    )
    start_times = sorted(
        float(path.name.partition("-")[0]) for path in tmp_path.glob("*.call")
    )
    # Calls can start late, so allow each of the four clients one extra call per one-second window.
    assert len(start_times) == 48 and all(
        end - start > 1 for start, end in zip(start_times, start_times[25:])
    )


@without_broadcasts
def test_unrequested_directory_entries_are_not_shuffled(spark, either_join):
    directory_df = make_df(
        spark,
        schema_ddl("postal_directory"),
        [answer(n, f"{n} OAK ST") for n in range(2000)],
    )
    matching_keys = [(f"{n} OAK ST", "78701") for n in range(10, 30)]
    requests_df = make_df(
        spark,
        "street string, zipcode string",
        [*matching_keys, *matching_keys, ("1 ELM ST", "78701"), (None, None)],
    )
    result_df = directory_provider(directory_df)(requests_df)
    assert (
        max(
            shuffle.n_rows
            for shuffle in find_shuffles_with_columns(result_df, "entry_id")
        )
        < 40
    )
    assert collect_sorted(result_df, "street", "zipcode") == matching_keys
