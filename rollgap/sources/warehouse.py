"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered subfolder and is committed by an empty ``.done`` marker next to it, so an interrupted
job leaves the previous state readable. A version holds a ``full`` snapshot, ``added`` rows, or ``revised`` rows, which
are inserts and retractions with a ``_weight`` of 1 and -1. Nothing is ever deleted; versions before a table's latest
``full`` snapshot are no longer part of it. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rollgap.operators.ordering import last_per_key
from rollgap.operators.revisions import (
    WEIGHT_COLUMN,
    apply_revisions,
    difference,
    consolidate_revisions,
)
from rollgap.runtime import COMPRESSION, compute_metrics, union_all, write_with_metrics
from rollgap.sources.files import HadoopFolder
from rollgap.sources.key_ranges import KeyFilter, range_bits, read_ranges, write_ranges

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)\.(?P<mode>[a-z]+)\.(?P<tag>[\w-]+))(?P<done>\.done)?"
)
_UNTAGGED, _COMPACTED = "untagged", "compacted"
_TABLE_METADATA_FILE = "_table.json"
_KEY_RANGES = "key_ranges"

# The session config key identifying the warehouse whose tables are registered as views.
_VIEWS_FOLDER_KEY = "rollgap.views.folder"

# Opening a change set costs about as much as reading this many bytes. A few change sets do not justify compaction.
_OPEN_COST_BYTES = 4 << 20
_TOLERATED_BYTES = 8 * _OPEN_COST_BYTES

# Change sets are grouped into tiers sized by powers of this, so a lookup opens few groups even with many change sets.
_TIER = 8


class TableVersion(NamedTuple):
    """A committed version of a table."""

    path: str
    number: int
    mode: str
    tag: str

    @property
    def is_full(self) -> bool:
        """Whether this is a full snapshot that supersedes all earlier versions."""
        return self.mode == "full"


def _group_into_tiers(
    live_versions: list[TableVersion],
) -> Iterator[list[TableVersion]]:
    """Yield the snapshot, then the change sets in tiers, largest first. A tier is stable until merged into another."""
    yield live_versions[:1]
    changes = live_versions[1:]
    tier_size = _TIER ** len(live_versions).bit_length()
    while changes:
        while tier_size > len(changes):
            tier_size //= _TIER
        yield changes[:tier_size]
        changes = changes[tier_size:]


def _text_bytes_expr(df: DataFrame) -> str:
    """Build an SQL aggregate for the total byte length of all string columns."""
    names = (name.replace("`", "``") for name, dtype in df.dtypes if dtype == "string")
    lengths = " + ".join(f"coalesce(octet_length(`{name}`), 0L)" for name in names)
    return f"coalesce(sum({lengths or '0L'}), 0)"


class Warehouse:
    """The tables and exports stored under one root folder.

    A write may carry a *tag* that identifies its origin, such as a run or a micro-batch. Appending or revising with a
    tag that the table already has is a no-op, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self._descriptions: dict[str, dict] = {}
        self._sizes: dict[str, int] = {}
        self._ranges: dict[tuple[str, ...], dict[tuple, DataFrame]] = {}
        self._laying_out: dict[tuple[str, ...], threading.Lock] = {}

    # Versions

    def versions(self, name: str) -> list[TableVersion]:
        """Return the committed versions of a table, oldest first."""
        table_path = f"{self.folder.path}/{name}"
        committed = (match for match in self._listing(name) if match["done"])
        return [
            TableVersion(
                f"{table_path}/{v['folder']}", int(v["number"]), v["mode"], v["tag"]
            )
            for v in committed
        ]

    def latest(self, name: str) -> TableVersion | None:
        """Return the latest committed version of a table, if any."""
        return next(reversed(self.versions(name)), None)

    def tagged(self, name: str, tag: str) -> TableVersion | None:
        """Return the first committed version of a table with the given tag, if any."""
        return next(
            (version for version in self.versions(name) if version.tag == tag), None
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.latest(name) is not None

    def publish(
        self,
        name: str,
        write: Callable[[str], Any],
        *,
        tag: str = _UNTAGGED,
        mode: str = "full",
    ) -> str:
        """Call ``write`` to populate a new version folder in any format, then commit it and return its path."""
        version = f"{self._next_number(name):08d}.{mode}.{tag}"
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"a tag holds only letters, digits, '_' and '-', unlike {tag!r}"
            )
        path = f"{self.folder.path}/{name}/{version}"
        write(path)
        self.folder.write_text(f"{name}/{version}.done")
        return path

    def publish_json(
        self, name: str, content: dict[str, Any], *, tag: str = _UNTAGGED
    ) -> None:
        """Store a small document, such as a report, as the ``part.json`` of a new version."""
        text = json.dumps(content, indent=2)
        self.publish(
            name,
            lambda path: HadoopFolder(self.spark, path).write_text("part.json", text),
            tag=tag,
        )

    def read_json(self, name: str) -> dict[str, Any]:
        """Read the latest document that ``publish_json`` stored under ``name``."""
        return json.loads(
            HadoopFolder(self.spark, self._live(name)[0].path).read_text("part.json")
        )

    # Writing rows

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        tag: str = _UNTAGGED,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. ``df`` may itself read from the table.

        The row count and the SQL aggregates in ``figures`` are recorded as metrics during the write.
        """
        return self._write(name, df, tag, "full", figures or {}, partition_by)

    def append(self, name: str, df: DataFrame, *, tag: str = _UNTAGGED) -> DataFrame:
        """Append rows, creating the table on first use, and return the rows stored under the tag."""
        return self._change(name, df, tag, "added", {})

    def revise(
        self, name: str, before: DataFrame, after: DataFrame, *, tag: str = _UNTAGGED
    ) -> DataFrame:
        """Replace the rows ``before`` with ``after`` in a table of distinct rows, writing only the diff.

        The diff is returned with its ``_weight`` column and counted in the ``n_added`` and ``n_removed`` metrics.
        """
        counts = {
            "n_added": f"count_if({WEIGHT_COLUMN} > 0)",
            "n_removed": f"count_if({WEIGHT_COLUMN} < 0)",
        }
        metrics = {**counts, "n_rows": " - ".join(counts.values())}
        written_df = self._change(
            name, difference(before, after), tag, "revised", metrics
        )
        self.compact(name)
        return written_df

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        *,
        tag: str = _UNTAGGED,
    ) -> DataFrame:
        """Upsert rows by key without looking up existing rows, and return the rows written.

        Only the changes are written. ``read_merged`` merges them on read until ``compact`` rewrites the table.
        """
        written_df = self.append(
            name, changes.withColumn("_version", lit(self._next_number(name))), tag=tag
        )
        self.compact(name, lambda df: last_per_key(df, keys, ["_version"]))
        return written_df.drop("_version")

    def compact(
        self, name: str, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite a table as a single snapshot once its change sets cost more to read than the latest snapshot.

        This limits write amplification: a row is rewritten only a few times, however many small writes there are.
        """
        snapshot_size, *change_sizes = map(self._size, self._live(name))
        if (
            sum(change_sizes) + len(change_sizes) * _OPEN_COST_BYTES
            > snapshot_size + _TOLERATED_BYTES
        ):
            self.replace(name, merge(self.read(name)), tag=_COMPACTED)

    # Reading rows

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot with all later changes applied. Given a schema, a missing table reads as empty."""
        if schema is not None and not self.exists(name):
            return self._nothing(schema)
        live = self._live(name)
        df = self.scan([v for v in live if v.mode != "revised"])
        revised = [v for v in live if v.mode == "revised"]
        return apply_revisions(df, self.scan(revised)) if revised else df

    def scan(self, versions: list[TableVersion]) -> DataFrame:
        """Read the given versions as written. If any are ``revised``, rows from the others have a null ``_weight``."""
        schema = self._schema(
            max(versions, key=lambda version: version.mode == "revised")
        )
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def read_among(
        self,
        name: str,
        keys: Sequence[str],
        wanted: DataFrame,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the rows whose SQL expressions ``keys`` match the ``values`` (default: ``keys``) of a row in ``wanted``.

        For a large table, only the key ranges containing those keys are scanned. ``lay_out`` builds them on demand.
        """
        parts = self.lay_out(name, keys)
        key_filter = KeyFilter(
            wanted, values or keys, max(bits or 0 for _, bits in parts)
        )
        matched = key_filter.pick(
            union_all(
                df if bits is None else key_filter.prune(df, bits) for df, bits in parts
            ),
            keys,
        )
        if WEIGHT_COLUMN not in matched.columns:
            return matched
        return (
            consolidate_revisions(matched.fillna(1, WEIGHT_COLUMN))
            .filter(f"{WEIGHT_COLUMN} > 0")
            .drop(WEIGHT_COLUMN)
        )

    def read_merged(
        self,
        name: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest row per key of a table maintained by ``upsert``, optionally only for keys in ``among``."""
        if not self.exists(name):
            return self.read(name, schema)
        df = self.read(name) if among is None else self.read_among(name, keys, among)
        return last_per_key(df, keys, ["_version"]).drop("_version")

    def lay_out(
        self, name: str, keys: Sequence[str]
    ) -> list[tuple[DataFrame, int | None]]:
        """Build any missing key-range-partitioned copies of a table's large tiers. Later sessions reuse them.

        Returns the table's parts, each with its number of range bits, or None if it is read in its original layout.
        """
        parts, small_versions, range_dfs = [], [], {}
        with self._laying_out.setdefault((name, *keys), threading.Lock()):
            for tier in _group_into_tiers(self._live(name)):
                bits = range_bits(sum(map(self._content_size, tier)))
                if bits or len(tier) > 1:
                    cached = self._ranges.get((name, *keys), {}).get((*tier, bits))
                    range_dfs[(*tier, bits)] = (
                        self._open_ranges(name, keys, tier, bits)
                        if cached is None
                        else cached
                    )
                    parts.append((range_dfs[(*tier, bits)], bits))
                else:
                    small_versions += tier
            self._ranges[(name, *keys)] = range_dfs
        return [*parts, (self.scan(small_versions), None)] if small_versions else parts

    def changes_since(self, name: str, version_number: int) -> DataFrame | None:
        """Return the inserts and retractions after a version, with ``_weight``, or None if the table was replaced."""
        later_versions = [
            v
            for v in self.versions(name)
            if v.number > version_number and v.tag != _COMPACTED
        ]
        if any(version.is_full for version in later_versions):
            return None
        df = (
            self.scan(later_versions)
            if later_versions
            else self._nothing(self._schema(self._live(name)[0]))
        )
        return (
            df.fillna(1, WEIGHT_COLUMN)
            if WEIGHT_COLUMN in df.columns
            else df.withColumn(WEIGHT_COLUMN, lit(1))
        )

    # Metrics

    def recorded(self, version: TableVersion) -> dict[str, Any]:
        """Return the metrics recorded when a version was written."""
        return self._description(version)["figures"]

    def figures(
        self, name: str, aggregates: Mapping[str, str] | None = None
    ) -> dict[str, Any]:
        """Return a table's ``n_rows`` and the named counts or sums, scanning it only if they were not recorded."""
        metric_names = ["n_rows", *(aggregates or {})]
        recorded = [self.recorded(v) for v in self._live(name)]
        if all(metric in metrics for metrics in recorded for metric in metric_names):
            return {
                metric: sum(metrics[metric] for metrics in recorded)
                for metric in metric_names
            }
        return compute_metrics(self.read(name), aggregates or {})

    # Views

    def create_views(self) -> list[str]:
        """Register every table as a temporary view, replacing ``/`` with ``_`` in its name, and return the view names.

        The views track this session's later writes to the warehouse. Call again to pick up writes by other sessions.
        """
        self.spark.conf.set(_VIEWS_FOLDER_KEY, self.folder.path)
        return [self._create_view(name) for name in self._tables("")]

    def _create_view(self, name: str) -> str:
        view = re.sub(r"\W", "_", name)
        self.read(name).createOrReplaceTempView(view)
        return view

    def _tables(self, parent: str) -> Iterator[str]:
        for name in (
            f"{parent}/{child}".lstrip("/")
            for child in self.folder.names(parent)
            if child.isidentifier()
        ):
            if latest := self.latest(name):
                yield from (
                    [name]
                    if HadoopFolder(self.spark, latest.path).exists(
                        _TABLE_METADATA_FILE
                    )
                    else []
                )
            elif not parent and name != _KEY_RANGES:
                yield from self._tables(name)

    def _open_ranges(
        self, name: str, keys: Sequence[str], versions: list[TableVersion], bits: int
    ) -> DataFrame:
        digest = hashlib.sha256(repr(list(keys)).encode()).hexdigest()[:12]
        df = self.scan(versions)
        copy_name = f"{_KEY_RANGES}/{name}/{digest}-{versions[0].number}-{versions[-1].number}-{bits}"
        if not self.exists(copy_name):
            self.publish(copy_name, partial(write_ranges, df, keys, bits))
        return read_ranges(self.spark, df.schema, self.latest(copy_name).path)

    def _size(self, version: TableVersion) -> int:
        if version.path not in self._sizes:
            _, self._sizes[version.path] = HadoopFolder(
                self.spark, version.path
            ).stamp()
        return self._sizes[version.path]

    def _content_size(self, version: TableVersion) -> int:
        """Estimate the size with strings uncompressed, so that a better codec does not put more rows in a key range."""
        return max(self._size(version), self._description(version).get("text_bytes", 0))

    def _description(self, version: TableVersion) -> dict:
        if version.path not in self._descriptions:
            folder = HadoopFolder(self.spark, version.path)
            if folder.exists(_TABLE_METADATA_FILE):
                metadata = json.loads(folder.read_text(_TABLE_METADATA_FILE))
            else:
                metadata = {
                    "schema": self.spark.read.parquet(version.path).schema.jsonValue(),
                    "figures": {},
                }
            self._descriptions[version.path] = metadata
        return self._descriptions[version.path]

    def _schema(self, version: TableVersion) -> StructType:
        return StructType.fromJson(self._description(version)["schema"])

    def _listing(self, name: str) -> list[re.Match]:
        return [
            match
            for match in map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names(name))
            if match
        ]

    def _next_number(self, name: str) -> int:
        return 1 + max(
            (int(match["number"]) for match in self._listing(name)), default=0
        )

    def _live(self, name: str) -> list[TableVersion]:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no finished table {name!r} in {self.folder.path}")
        return versions[
            max(index for index, version in enumerate(versions) if version.is_full) :
        ]

    def _nothing(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    def _change(
        self, name: str, df: DataFrame, tag: str, mode: str, figures: Mapping[str, str]
    ) -> DataFrame:
        if tag != _UNTAGGED and (existing_version := self.tagged(name, tag)):
            return self.scan([existing_version])
        latest = self.latest(name)
        if (
            latest
            and (table_dtypes := self.scan([latest]).drop(WEIGHT_COLUMN).dtypes)
            != df.drop(WEIGHT_COLUMN).dtypes
        ):
            raise ValueError(f"{name} has the columns {table_dtypes}, not {df.dtypes}")
        return self._write(name, df, tag, mode if latest else "full", figures)

    def _write(
        self,
        name: str,
        df: DataFrame,
        tag: str,
        mode: str,
        figures: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        metric_exprs = {**figures, "_text_bytes": _text_bytes_expr(df)}

        def write_version(path: str) -> None:
            metrics = write_with_metrics(
                df,
                lambda rows: rows.write.partitionBy(*partition_by).parquet(
                    path, compression=COMPRESSION
                ),
                metric_exprs,
            )
            text_bytes = metrics.pop("_text_bytes")
            self._descriptions[path] = {
                "schema": df.schema.jsonValue(),
                "figures": metrics,
                "text_bytes": text_bytes,
            }
            HadoopFolder(self.spark, path).write_text(
                _TABLE_METADATA_FILE, json.dumps(self._descriptions[path])
            )

        written_df = self.spark.read.schema(df.schema).parquet(
            self.publish(name, write_version, tag=tag, mode=mode)
        )
        if self.spark.conf.get(_VIEWS_FOLDER_KEY, None) == self.folder.path:
            self._create_view(name)
        return written_df.select(*df.columns) if partition_by else written_df
