"""Access to a paid lookup service, with rate limiting, request deduplication and isolation of failing requests."""

from __future__ import annotations

import json
import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by
from pyspark.sql.types import StructType

from rollgap.operators.lookups import REQUEST_COLUMNS
from rollgap.runtime import (
    iter_arrow_rows,
    for_each_partition,
    materialize,
    materialize_with_count,
    get_parallelism,
    union_all,
)
from rollgap.sources.files import list_file_names, write_file
from rollgap.sources.warehouse import Warehouse

FAILED_REQUESTS = "quarantine/failed_requests"

_ANSWERS = "service_answers"
_ERRORS = "service_errors"
_JOURNALS = "service_journals"
_REQUEST_SCHEMA = "street string, zipcode string"
_OUTCOME_SCHEMAS = {
    _ERRORS: "error string, failed_at timestamp, run string",
    _ANSWERS: "found boolean, residential string, vacant string, active string, ss_lon double, ss_lat double",
}


class Request(NamedTuple):
    """A lookup request: the uppercase house number and street, and the ZIP code."""

    street: str
    zipcode: str


class Answer(NamedTuple):
    """The service's best candidate for a request."""

    residential: str | None
    vacant: str | None
    active: str | None
    ss_lon: float | None
    ss_lat: float | None


Outcome = Answer | Exception | None
Client = Callable[[Sequence[Request]], Sequence[Outcome]]


class ThrottledError(Exception):
    """Raised by a client when the service throttles it. ``seconds`` is the retry delay, if the service gives one."""

    def __init__(self, seconds: float = 0.0):
        super().__init__(seconds)
        self.seconds = seconds


class CallTimeoutError(TimeoutError):
    """Raised when a call times out and is abandoned while still in flight."""


class ServiceUnavailableError(RuntimeError):
    """Raised when consecutive failures or throttled calls indicate a service outage rather than bad requests."""


@dataclass(frozen=True)
class ServiceConfig:
    """Connection, retry and rate limit settings for the service.

    Attributes:
        connect: The client factory. A client takes a batch of requests and returns one outcome for each: an answer,
            None if there is no candidate, or an exception. If it cannot tell which requests failed, it raises instead.
            A task replaces its client after a timeout or after two consecutive ``ConnectionError`` failures.
        concurrency: The maximum number of concurrent clients.
        batch_size: The maximum number of requests per call.
        attempts: How many times a run sends a failing request individually before continuing without an answer.
        backoff_seconds: The initial retry delay, which doubles with each retry.
        calls_per_second: The rate limit across all clients, or None for no limit.
        outage_after: The job aborts once a client has this many consecutive new requests fail, or one call
            throttled this many times.
        timeout_seconds: The timeout for connecting and for each call, or None for no limit. If set, each runs in its
            own thread. A timed-out call cannot be cancelled and may still be billed.
    """

    connect: Callable[[], Client]
    concurrency: int = 4
    batch_size: int = 100
    attempts: int = 5
    backoff_seconds: float = 1.0
    calls_per_second: float | None = None
    outage_after: int = 10
    timeout_seconds: float | None = None

    def __post_init__(self) -> None:
        if min(self.concurrency, self.batch_size, self.attempts, self.outage_after) < 1:
            raise ValueError(
                "concurrency, batch_size, attempts and outage_after must be at least 1"
            )
        if any(
            limit is not None and limit <= 0
            for limit in (self.calls_per_second, self.timeout_seconds)
        ):
            raise ValueError("timeout_seconds and calls_per_second must be positive")

    def back_off(self, n_failures: int) -> None:
        """Sleep for the exponential backoff delay after ``n_failures`` failures."""
        if n_failures > 0:
            time.sleep(math.ldexp(self.backoff_seconds, n_failures - 1))


def _call_with_timeout(seconds: float | None, func: Callable[[], Any]) -> Any:
    """Return ``func()`` or raise ``CallTimeoutError``. Uses a daemon thread so that a hung call cannot block exit."""
    if seconds is None:
        return func()
    future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except BaseException as error:
            future.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    if not wait([future], seconds).done:
        raise CallTimeoutError(f"no reply within {seconds} seconds")
    return future.result()


class ServiceCaller:
    """A wrapper around one of a job's clients, identified by the zero-based index ``number``."""

    def __init__(self, service: ServiceConfig, number: int):
        self._service, self._number = service, number
        self._round = self._failed_in_a_row = self._cut_off_in_a_row = 0
        self._client: Client | None = None

    def ask(self, requests: Sequence[Request]) -> Iterator[Outcome]:
        """Yield the outcome of each request in order. A failed batch is bisected to isolate the failing requests."""
        response = self._reply(requests)
        if isinstance(response, Exception) and (mid := len(requests) // 2):
            yield from self.ask(requests[:mid])
            yield from self.ask(requests[mid:])
        else:
            outcomes = [response] if isinstance(response, Exception) else response
            yield from outcomes
            self._watch_for_outage(outcomes)

    def ask_again(self, requests: Sequence[Request]) -> Iterator[Outcome]:
        """Retry previously failed requests one at a time. Repeat failures do not count toward outage detection."""
        for request in requests:
            response = self._reply([request])
            yield response if isinstance(response, Exception) else response[0]

    def _watch_for_outage(self, outcomes: list[Outcome]) -> None:
        all_failed = all(isinstance(outcome, Exception) for outcome in outcomes)
        last = outcomes[-1]
        self._failed_in_a_row = (
            self._failed_in_a_row + len(outcomes) if all_failed else 0
        )
        if self._failed_in_a_row >= self._service.outage_after:
            raise ServiceUnavailableError(
                f"{self._failed_in_a_row} requests in a row have failed: {last!r}"
            ) from last
        self._service.back_off(self._failed_in_a_row - 1)

    def _reply(self, requests: Sequence[Request]) -> list[Outcome] | Exception:
        """Return a call's outcomes or its exception. Throttling is not a request failure, so the call is retried."""
        for n_throttled in count(1):
            try:
                outcomes = self._call(requests)
            except ThrottledError as throttled:
                if n_throttled >= self._service.outage_after:
                    raise ServiceUnavailableError(
                        f"a call was throttled {n_throttled} times in a row"
                    ) from throttled
                if throttled.seconds > 0:
                    time.sleep(throttled.seconds)
                else:
                    self._service.back_off(n_throttled)
            except Exception as error:
                self._cut_off_in_a_row = (
                    self._cut_off_in_a_row + 1
                    if isinstance(error, ConnectionError)
                    else 0
                )
                if isinstance(error, CallTimeoutError) or self._cut_off_in_a_row > 1:
                    self._client, self._cut_off_in_a_row = None, 0
                return error
            else:
                self._cut_off_in_a_row = 0
                return outcomes

    def _call(self, requests: Sequence[Request]) -> list[Outcome]:
        if self._client is None:
            self._client = _call_with_timeout(
                self._service.timeout_seconds, self._service.connect
            )
        self._wait_for_turn()
        outcomes = _call_with_timeout(
            self._service.timeout_seconds, partial(self._client, requests)
        )
        return [
            outcome if isinstance(outcome, Exception) else outcome and Answer(*outcome)
            for _, outcome in zip(requests, outcomes, strict=True)
        ]

    def _wait_for_turn(self) -> None:
        """Wait for this client's next rate limit slot. Slots are assigned round-robin, so clients never coordinate."""
        if rate := self._service.calls_per_second:
            n_clients = self._service.concurrency
            self._round = max(
                self._round + 1,
                math.ceil((time.time() * rate - self._number) / n_clients),
            )
            time.sleep(
                max((self._round * n_clients + self._number) / rate - time.time(), 0)
            )


def _encode_journal_line(request: Request, outcome: Outcome, run: str) -> bytes:
    if isinstance(outcome, Exception):
        fields = {
            "error": repr(outcome),
            "failed_at": datetime.now(timezone.utc).isoformat(),
            "run": run,
        }
    else:
        fields = {
            "found": outcome is not None,
            **(outcome._asdict() if outcome else {}),
        }
    return json.dumps(request._asdict() | fields).encode() + b"\n"


def _send_partition_requests(
    service: ServiceConfig, run: str, journal: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Send the requests of one sorted partition. Journal files are named by offset, so a retried task can resume."""
    partition_id = TaskContext.get().partitionId()
    caller = ServiceCaller(service, partition_id)
    folder = f"{journal}/{partition_id}"
    offset = max(
        (
            int(name.removesuffix(".json"))
            for name in list_file_names(folder)
            if name.endswith(".json")
        ),
        default=0,
    )
    for has_failed, rows in groupby(
        islice(iter_arrow_rows(batches), offset, None), itemgetter("has_failed")
    ):
        while requests := [
            Request(row["street"], row["zipcode"])
            for row in islice(rows, service.batch_size)
        ]:
            lines = []
            try:
                for outcome in (caller.ask_again if has_failed else caller.ask)(
                    requests
                ):
                    lines.append(
                        _encode_journal_line(requests[len(lines)], outcome, run)
                    )
            finally:
                if lines:
                    offset += len(lines)
                    write_file(f"{folder}/{offset}.json", lines)


class ServiceProvider:
    """A lookup provider that calls the service from the executors.

    Each batch's outcomes are journaled to shared storage before the next batch is sent. Completed or abandoned journals
    are ingested into the ``service_answers`` and ``service_errors`` tables. A lost executor or a restarted job
    therefore resends at most the batches that were in flight.

    Failed requests are deferred and retried together, so the job backs off once per attempt rather than once per
    request. Requests that still fail are quarantined in ``FAILED_REQUESTS`` and retried by a later run.
    """

    def __init__(self, service: ServiceConfig, warehouse: Warehouse):
        self.service = service
        self.warehouse = warehouse
        self._run = uuid.uuid4().hex
        self._one_at_a_time = threading.Lock()

    def __call__(self, requests: DataFrame) -> DataFrame:
        pending = requested = materialize(requests.distinct())
        with self._one_at_a_time:
            self._collect_journals()
            for n_failures in range(self.service.attempts):
                pending, n_pending = materialize_with_count(
                    self._still_to_ask(pending.select(*REQUEST_COLUMNS))
                )
                if not n_pending:
                    break
                self.service.back_off(n_failures)
                self._send(pending)
            failed = (
                self._list_failures(requested)
                .join(requested, REQUEST_COLUMNS, "left_semi")
                .select(*REQUEST_COLUMNS, "error")
            )
            return union_all(
                [
                    self._outcomes(_ANSWERS, requested).filter("found").drop("found"),
                    failed,
                ]
            )

    def _outcomes(self, table: str, requests: DataFrame | None = None) -> DataFrame:
        if requests is not None and self.warehouse.exists(table):
            return self.warehouse.read_among(table, REQUEST_COLUMNS, requests)
        return self.warehouse.read(
            table, StructType.fromDDL(f"{_REQUEST_SCHEMA}, {_OUTCOME_SCHEMAS[table]}")
        )

    def _unanswered(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            self._outcomes(_ANSWERS, requests), REQUEST_COLUMNS, "left_anti"
        )

    def _still_to_ask(self, requests: DataFrame) -> DataFrame:
        n_run_failures = count_if(col("run") == self._run).alias("n")
        failure_counts = (
            self._outcomes(_ERRORS, requests)
            .groupBy(*REQUEST_COLUMNS)
            .agg(n_run_failures)
        )
        unanswered = self._unanswered(requests).join(
            failure_counts, REQUEST_COLUMNS, "left"
        )
        pending = unanswered.filter(f"coalesce(n, 0) < {self.service.attempts}")
        return pending.selectExpr(*REQUEST_COLUMNS, "n IS NOT NULL AS has_failed")

    def _send(self, requests: DataFrame) -> None:
        partitioned = requests.repartition(
            self.service.concurrency, *REQUEST_COLUMNS
        ).sortWithinPartitions("has_failed", *REQUEST_COLUMNS)
        folder = self.warehouse.folder
        journal = f"{_JOURNALS}/{uuid.uuid4().hex}"
        folder.create(journal)
        for_each_partition(
            partitioned,
            partial(
                _send_partition_requests,
                self.service,
                self._run,
                f"{folder.path}/{journal}",
            ),
        )
        self._collect_journals()

    def _collect_journals(self) -> None:
        folder = self.warehouse.folder
        ingested = {version.tag for version in self.warehouse.versions(_ANSWERS)}
        for name in sorted(set(folder.names(_JOURNALS)) - ingested):
            # A journal has one small file per batch, so materialize it to list and open the files only once.
            reader = self.warehouse.spark.read.schema(
                ", ".join([_REQUEST_SCHEMA, *_OUTCOME_SCHEMAS.values()])
            )
            journal = reader.json(
                f"{folder.path}/{_JOURNALS}/{name}",
                recursiveFileLookup=True,
                mode="FAILFAST",
            )
            entries = materialize(
                journal.coalesce(get_parallelism(self.warehouse.spark))
            )
            # Write the answers last, since that write marks the journal as ingested.
            for table, schema in _OUTCOME_SCHEMAS.items():
                fields = StructType.fromDDL(schema).fieldNames()
                outcomes = entries.select(*REQUEST_COLUMNS, *fields).dropna(
                    "all", subset=fields
                )
                self.warehouse.append(table, outcomes.hint("rebalance"), tag=name)

    def _list_failures(self, wanted: DataFrame) -> DataFrame:
        """Rebuild ``FAILED_REQUESTS``, checking only ``wanted`` and quarantined requests instead of all past errors."""
        quarantined = self.warehouse.read(
            FAILED_REQUESTS, StructType.fromDDL(_REQUEST_SCHEMA)
        )
        errors = self._outcomes(
            _ERRORS, union_all([wanted, quarantined]).select(*REQUEST_COLUMNS)
        )
        last_error_aggs = max_by("error", "failed_at").alias("error"), F.max(
            "failed_at"
        ).alias("failed_at")
        failures = materialize(
            errors.groupBy(*REQUEST_COLUMNS).agg(
                F.count("*").alias("n_failures"), *last_error_aggs
            )
        )
        return self.warehouse.replace(FAILED_REQUESTS, self._unanswered(failures))
