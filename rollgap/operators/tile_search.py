"""Exact neighbour searches that need no distance limit.

Sites are sorted along a Z-order curve and split into compact tiles of bounded size, regardless of spatial skew. Each
query point first searches its own tile, which gives an upper bound on its search distance. It is then sent, in
batches of probes, only to the other tiles whose bounding boxes are within that bound. Probes for a hot tile are
spread over several tasks.

Only one bounding box per tile is collected and broadcast. Tile size grows with the data to keep the tile count bounded.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollgap.functions.geometry import z_order
from rollgap.operators.box_tree import (
    BOX_DTYPE,
    BoxTree,
    kd_order,
    merge_boxes,
    site_boxes,
)
from rollgap.runtime import (
    BROADCAST_BYTES,
    iter_arrow_rows,
    checkpoint,
    checkpoint_with_count,
    checkpoint_measured,
    get_parallelism,
)

MAX_SITES_PER_TILE = 4096

_MAX_TILES = BROADCAST_BYTES // BOX_DTYPE.itemsize
_TILES_PER_TASK = 128
_TILES_PER_SPLIT = 16
_TASKS_PER_PROBE_GROUP = 16
_COALESCED_BYTES = 16 << 20
_QUERY_BATCH_SIZE = 1024

# ``slot`` is unique and increases along the curve. A site with weight 0 is query-only and never returned as a match.
_SITE_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("x", "f8"),
        ("y", "f8"),
        ("weight", "i8"),
        ("core", "f8"),
        ("asks", "i8"),
        ("slot", "i8"),
    ]
)
_INPUT_COLUMNS = _SITE_DTYPE.names[:-1]
_QUERY_POINT_DTYPE = np.dtype(
    [("id", "i8"), ("x", "f8"), ("y", "f8"), ("core", "f8"), ("slot", "i8")]
)
_PROBE_DTYPE = np.dtype(
    [("asker", _QUERY_POINT_DTYPE), ("question", "i8"), ("bound", "f8")]
)

# Reduces a tile's local results before they are checkpointed, given the ids of the sites that also probe other tiles.
ReduceFn = Callable[[list[pa.RecordBatch], np.ndarray], Iterable[pa.RecordBatch]]


class SpatialQuery(Protocol):
    """A neighbour query that is evaluated for every query point."""

    def assess(
        self, query_points: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper cost bounds for each (query point, box) pair. See ``box_tree.AssessFn``."""

    def answer(self, query_points: np.ndarray, sites: np.ndarray) -> pa.RecordBatch:
        """Reduce the (query point, site) pairs from one tile to that tile's partial result."""


def _split_by_quadtree(z: np.ndarray, size: int) -> Iterator[slice]:
    """Split sorted Z-order values at quadtree cell boundaries until no slice is longer than ``size``."""
    stack = [(0, len(z))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= size:
            yield slice(start, stop)
            continue
        split_bit = int(z[start] ^ z[stop - 1]).bit_length() - 1
        middle = (
            (start + stop) // 2
            if split_bit < 0
            else int(np.searchsorted(z, z[stop - 1] >> split_bit << split_bit))
        )
        stack += (middle, stop), (start, middle)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate batches into tables of at least ``n_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _pack_tiles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by ``z`` into serialized tiles. A tile's id is its first slot."""
    slot = TaskContext.get().partitionId() << 36
    for table in coalesce_batches(batches, size * _TILES_PER_SPLIT):
        sites = np.zeros(len(table), _SITE_DTYPE)
        for name in _INPUT_COLUMNS:
            sites[name] = table[name].to_numpy()
        for tile_slice in _split_by_quadtree(table["z"].to_numpy(), size):
            tile = sites[tile_slice].take(
                kd_order(sites["x"][tile_slice], sites["y"][tile_slice])
            )
            tile["slot"] = slot + np.arange(len(tile))
            box = merge_boxes(site_boxes(tile[tile["weight"] > 0]), size)
            yield pa.record_batch(
                {"tile": [slot], "sites": [tile.tobytes()], "box": [box.tobytes()]}
            )
            slot += len(tile)


def _build_tiles(sites: DataFrame, size: int) -> DataFrame:
    """Return one row per tile, with its serialized sites and the bounding box of those with positive weight."""
    sites, stats = checkpoint_measured(
        sites, n=count("*"), x0=F.min("x"), y0=F.min("y"), x1=F.max("x"), y1=F.max("y")
    )
    n, x0, y0, x1, y1 = (stats[name] or 0 for name in ("n", "x0", "y0", "x1", "y1"))
    sites_with_z = sites.withColumn(
        "z", z_order(col("x"), col("y"), x0, y0, max(x1 - x0, y1 - y0) or 1.0)
    )
    size = max(size, 8 * n // _MAX_TILES)
    while True:
        n_partitions = max(
            min(get_parallelism(sites.sparkSession), 1 + 2 * n // size),
            n // (size * _TILES_PER_TASK),
        )
        sorted_sites = sites_with_z.repartitionByRange(
            n_partitions, "z", "x", "y", "id"
        ).sortWithinPartitions("z", "x", "y", "id")
        packed = sorted_sites.mapInArrow(
            lambda batches: _pack_tiles(batches, size),
            "tile long, sites binary, box binary",
        )
        tiles, n_tiles = checkpoint_with_count(packed)
        if n_tiles <= _MAX_TILES:
            return tiles
        size *= 4


class _Tile:
    """A deserialized tile with a spatial index over its sites, used within a task."""

    def __init__(self, packed: bytes):
        sites = np.frombuffer(packed, _SITE_DTYPE)
        self.askers = sites[sites["asks"] > 0][list(_QUERY_POINT_DTYPE.names)].astype(
            _QUERY_POINT_DTYPE
        )
        self._findable = sites[sites["weight"] > 0]
        self._tree = BoxTree(site_boxes(self._findable))

    def answers(
        self, query: SpatialQuery, query_points: np.ndarray, bound: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield this tile's partial results for the query points. ``bound`` is tightened in place."""
        for start in range(0, len(query_points), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            point_idx, site_idx = self._tree.search(
                query.assess, query_points[chunk], bound[chunk]
            )
            if len(point_idx):
                yield query.answer(
                    query_points[chunk].take(point_idx), self._findable.take(site_idx)
                )


def _make_probes(
    query_points: np.ndarray, query_idx: int, bound: np.ndarray
) -> np.ndarray:
    probes = np.empty(len(query_points), _PROBE_DTYPE)
    probes["asker"], probes["question"], probes["bound"] = (
        query_points,
        query_idx,
        bound,
    )
    return probes


def _group_probes_by_tile(
    tile_ids: np.ndarray, probes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per target tile with all of its probes, sorted by query point for better compression."""
    order = np.lexsort((probes["asker"]["slot"], tile_ids))
    unique_tile_ids, starts = np.unique(tile_ids[order], return_index=True)
    for tile_id, tile_probes in zip(
        unique_tile_ids, np.split(probes.take(order), starts[1:])
    ):
        yield pa.record_batch(
            {
                "tile": [tile_id],
                "probes": [zlib.compress(tile_probes.tobytes(), 1)],
                "probe_bytes": [tile_probes.nbytes],
            }
        )


def _search_local_tiles(
    batches: Iterator[pa.RecordBatch],
    names: np.ndarray,
    boxes: np.ndarray,
    queries: Sequence[SpatialQuery],
    limit: float,
    condense: ReduceFn | None,
) -> Iterator[pa.RecordBatch]:
    """Search each query point's own tile, and emit probes for other tiles that could hold an equal or better match.

    A task's tiles are adjacent and probe the same neighbours, so their probes are buffered into a few large batches.
    """
    tile_index = BoxTree(boxes)
    target_tile_ids = []
    probes = []
    buffered_bytes = 0
    for row in iter_arrow_rows(batches):
        local_tile = _Tile(row["sites"])
        results = []
        probing_site_ids = []
        for query_idx, query in enumerate(queries):
            bound = np.full(len(local_tile.askers), limit)
            results += local_tile.answers(query, local_tile.askers, bound)
            point_idx, tile_idx = tile_index.search(
                query.assess, local_tile.askers, bound
            )
            is_remote = names[tile_idx] != row["tile"]
            target_tile_ids.append(names[tile_idx[is_remote]])
            probes.append(
                _make_probes(
                    local_tile.askers.take(point_idx[is_remote]),
                    query_idx,
                    bound[point_idx[is_remote]],
                )
            )
            probing_site_ids.append(probes[-1]["asker"]["id"])
            buffered_bytes += probes[-1].nbytes
        yield from (
            condense(results, np.concatenate(probing_site_ids)) if condense else results
        )
        if buffered_bytes > _COALESCED_BYTES:
            yield from _group_probes_by_tile(
                np.concatenate(target_tile_ids), np.concatenate(probes)
            )
            target_tile_ids = []
            probes = []
            buffered_bytes = 0
    if buffered_bytes:
        yield from _group_probes_by_tile(
            np.concatenate(target_tile_ids), np.concatenate(probes)
        )


def _search_remote_tiles(
    batches: Iterator[pa.RecordBatch], queries: Sequence[SpatialQuery]
) -> Iterator[pa.RecordBatch]:
    """Evaluate each batch of probes against its target tile. Rows for the same tile arrive consecutively."""
    for _, tile_rows in groupby(iter_arrow_rows(batches), itemgetter("tile")):
        tile = None
        for row in tile_rows:
            tile = tile or _Tile(row["sites"])
            probes = np.frombuffer(
                b"".join(map(zlib.decompress, row["probes"])), _PROBE_DTYPE
            )
            for query_idx in np.unique(probes["question"]):
                query_probes = probes[probes["question"] == query_idx]
                yield from tile.answers(
                    queries[query_idx],
                    query_probes["asker"].copy(),
                    query_probes["bound"].copy(),
                )


def _join_probes_to_tiles(probe_batches: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join probes to tiles, with one row per large probe batch and one for all small batches from adjacent tasks."""
    is_small = col("probe_bytes") < MAX_SITES_PER_TILE * _SITE_DTYPE.itemsize
    salt = when(
        is_small, floor(spark_partition_id() / _TASKS_PER_PROBE_GROUP)
    ).otherwise(xxhash64("probes"))
    salted_groups = probe_batches.withColumn("share", salt).groupBy("tile", "share")
    grouped_probes = salted_groups.agg(collect_list("probes").alias("probes")).select(
        "tile", "probes"
    )
    return grouped_probes.join(tiles.select("tile", "sites").hint("merge"), "tile")


def _broadcast_tile_index(tiles: DataFrame) -> Broadcast:
    """Broadcast the ids and bounding boxes of tiles with searchable sites. ``_build_tiles`` bounds their number."""
    collected_tiles = tiles.where("length(box) > 0").select("tile", "box").toArrow()
    boxes = np.frombuffer(b"".join(collected_tiles["box"].to_numpy()), BOX_DTYPE)
    order = kd_order(boxes["x"], boxes["y"])
    return tiles.sparkSession.sparkContext.broadcast(
        (collected_tiles["tile"].to_numpy()[order], boxes[order])
    )


def search(
    sites: DataFrame,
    queries: Sequence[SpatialQuery],
    schema: str,
    limit: float = math.inf,
    tile_sites: int = MAX_SITES_PER_TILE,
    condense: ReduceFn | None = None,
) -> DataFrame:
    """Run the queries and return each tile's partial results, for the caller to aggregate per query point.

    ``sites`` must have ``id``, finite ``x`` and ``y``, ``weight``, ``core`` and ``asks`` (true for query points).
    Candidates that cost more than ``limit`` are pruned.
    """
    tiles = _build_tiles(sites.select(*_INPUT_COLUMNS), tile_sites)
    tile_index = _broadcast_tile_index(tiles)
    result_or_probe_schema = StructType.fromDDL(
        f"{schema}, tile long, probes binary, probe_bytes long"
    )
    arrow_schema = to_arrow_schema(result_or_probe_schema)

    def run_local_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _search_local_tiles(
            batches, *tile_index.value, queries, float(limit), condense
        ):
            null_columns = {
                field.name: pa.nulls(len(batch), field.type) for field in arrow_schema
            }
            yield pa.record_batch(
                null_columns | dict(zip(batch.column_names, batch.columns))
            )

    local_output = checkpoint(
        tiles.select("tile", "sites").mapInArrow(run_local_pass, result_or_probe_schema)
    )
    local_results = local_output.where("tile IS NULL").drop(
        "tile", "probes", "probe_bytes"
    )
    remote_probes = _join_probes_to_tiles(
        local_output.where("tile IS NOT NULL").select("tile", "probes", "probe_bytes"),
        tiles,
    )
    return local_results.unionByName(
        remote_probes.mapInArrow(
            lambda batches: _search_remote_tiles(batches, queries), schema
        )
    )
