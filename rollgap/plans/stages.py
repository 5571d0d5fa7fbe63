"""Lazily built, storable stages. :class:`rollgap.plans.run.Run` says what the stages are."""

from __future__ import annotations

import hashlib
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollgap.operators.abridging import compact_keyed_rows
from rollgap.runtime import (
    run_concurrently,
    materialize_with_metrics,
    compute_metrics,
    new_scratch_path,
)
from rollgap.settings import DEFAULTS, Settings
from rollgap.sources.inputs import InputReader
from rollgap.sources.warehouse import Warehouse

log = logging.getLogger("rollgap")


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """The warehouse in ``settings.out_dir``, or a new one in the shared scratch folder."""
    return Warehouse(spark, settings.out_dir or new_scratch_path(spark, "run"))


def report(warehouse: Warehouse, name: str, **figures: Any) -> None:
    """Log a few figures and keep them under ``reports/<name>``."""
    log.info("%s: %s", name, figures)
    warehouse.publish_json(f"reports/{name}", figures)


class _StageProperty(property):
    """A stage's property, with the counts and sums that describe its rows."""

    figures: Mapping[str, str]


def stage(
    build: Callable | None = None, *, reused: bool = False, **figures: str
) -> Any:
    """Make a method a property that is built once, on first use.

    A stage that the run keeps is stored under the method's name. Otherwise it stays a lazy plan, unless it is marked
    ``reused``: several later stages read it, so it is written to the scratch folder rather than computed again.
    Either write counts the rows, and takes the ``figures``, which are counts or sums in SQL.
    """
    if build is None:
        return partial(stage, reused=reused, **figures)

    @wraps(build)
    def get(stages: Stages) -> Any:
        return stages.resolve(build.__name__, partial(build, stages), reused, figures)

    declared = _StageProperty(get)
    declared.figures = figures
    return declared


class Stages:
    """The inputs, the warehouse and the finished stages of one run. ``keep`` names the stages to store.

    A run that names its ``job`` resumes that job's last run, whatever other jobs have run in the folder since.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        keep: Iterable[str] = (),
        job: str = "",
    ):
        self.spark = spark
        self.settings = settings
        self.keep = tuple(keep)
        self.inputs = InputReader(
            spark, data_dir, settings.address_files, settings.voter_files
        )
        self.warehouse = open_warehouse(spark, settings)
        self.tag = self._choose_tag(job) if settings.out_dir else "run"
        self._values: dict[str, Any] = {}
        self._figures: dict[str, dict[str, int]] = {}
        self._locks: dict[str, threading.Lock] = {}

    def need(self, *names: str) -> list[Any]:
        """The named stages, built side by side."""
        run_concurrently(
            self.spark,
            *(
                partial(getattr, self, name)
                for name in names
                if name not in self._values
            ),
        )
        return [self._values[name] for name in names]

    def figures(self, name: str) -> dict[str, int]:
        """A stage's ``n_rows`` and declared figures. They cost a job only if the stage was never written."""
        rows = getattr(self, name)
        return (
            self._figures[name]
            if name in self._figures
            else compute_metrics(rows, getattr(type(self), name).figures)
        )

    def counts(self, *names: str) -> dict[str, int]:
        """The number of rows in each of the named stages."""
        figures = run_concurrently(
            self.spark, *(partial(self.figures, name) for name in names)
        )
        return {name: taken["n_rows"] for name, taken in zip(names, figures)}

    def store_kept(self) -> None:
        """Build and store every kept stage."""
        self.need(*self.keep)

    def store(
        self, name: str, df: DataFrame, *partition_by: str, **figures: str
    ) -> DataFrame:
        """Replace a table of the warehouse, recording the figures, and return its stored rows."""
        log.info("storing %s in %s", name, self.warehouse.folder.path)
        return self.warehouse.replace(
            name, df, tag=self.tag, partition_by=partition_by, figures=figures
        )

    def is_current(self, name: str) -> bool:
        """Whether a table was last written by any run with the same inputs and parameters."""
        latest = self.warehouse.latest(name)
        return (
            latest is not None
            and latest.tag.partition("-")[0] == self.tag.partition("-")[0]
        )

    def lookup(
        self, name: str, keys: Sequence[str], build: Callable[[], DataFrame]
    ) -> Callable:
        """A function from wanted keys to their rows in a table, which is built and stored unless it is current."""
        if not self.is_current(name):
            self.store(name, build())
        return partial(self.warehouse.read_among, name, keys)

    def has_stored(self, name: str) -> bool:
        """Whether this run, or the one that it resumes, has finished writing that table or export."""
        latest = self.warehouse.latest(name)
        return latest is not None and latest.tag == self.tag

    def report(self, name: str, **figures: Any) -> None:
        """Log a few figures and keep them in the warehouse."""
        report(self.warehouse, name, **figures)

    def resolve(
        self,
        name: str,
        build: Callable[[], Any],
        reused: bool,
        figures: Mapping[str, str],
    ) -> Any:
        """The value of a stage: remembered, else read from the resumed run, else built."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._values:
                is_stored = self.settings.resume and self.has_stored(name)
                if is_stored or name in self.keep:
                    value = (
                        self.warehouse.read(name)
                        if is_stored
                        else self.store(name, build(), **figures)
                    )
                    self._figures[name] = self.warehouse.figures(name, figures)
                elif reused:
                    short, restore = compact_keyed_rows(build())
                    stored, self._figures[name] = materialize_with_metrics(
                        short, figures, deltas=True
                    )
                    value = restore(stored)
                else:
                    value = build()
                self._values[name] = value
            return self._values[name]

    def _choose_tag(self, job: str) -> str:
        """A new tag or, to resume, that of the last run with the same inputs and parameters."""
        decisive = replace(self.settings, out_dir=None, resume=False, heat_map=True)
        fingerprint = hashlib.sha256(
            repr((decisive, self.inputs.stamps())).encode()
        ).hexdigest()[:12]
        alike = [
            run.tag
            for run in self.warehouse.versions("runs")
            if run.tag.startswith(fingerprint)
        ]
        if self.settings.resume and alike:
            return ([tag for tag in alike if tag.endswith(job)] or alike)[-1]
        tag = f"{fingerprint}-{uuid.uuid4().hex[:8]}-{job}".rstrip("-")
        self.warehouse.publish_json(
            "runs",
            {"data_dir": self.inputs.folder.path, "settings": repr(decisive)},
            tag=tag,
        )
        return tag
