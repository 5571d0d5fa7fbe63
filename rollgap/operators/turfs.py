"""Split each group of points (``x``, ``y``) into compact turfs using k-means.

Coincident points are aggregated into weighted *sites*, and turfs are initialized as equal ranges of a Z-order curve.
Lloyd's algorithm then runs to convergence within *blocks* of a bounded number of turfs; nearly every group fits in one
block. Multi-block groups get a group-wide pass: sites closer to a turf in another block are reassigned, the blocks are
redrawn, and k-means runs again. Every step lowers the sum of squared distances, which guarantees termination.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
)

from rollgap.functions.geometry import z_order
from rollgap.operators.ordering import with_row_index
from rollgap.operators.skew import skew_join, split_skewed_keys
from rollgap.runtime import materialize, get_parallelism, union_all

TURFS_PER_BLOCK = 200

_MATRIX_CELLS = 1 << 16
_TOLERANCE_METRES = 0.5
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))

_SITE_COLUMNS = ["grp", "x", "y", "weight", "first_id", "n_turfs"]
_TURF_KEY = ["grp", "turf"]


def _find_nearest_centres(
    x: np.ndarray, y: np.ndarray, centre_x: np.ndarray, centre_y: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        np.arange(len(x)), 1 + len(x) * len(centre_x) // _MATRIX_CELLS
    )
    squared_distances = (
        (x[chunk, None] - centre_x) ** 2 + (y[chunk, None] - centre_y) ** 2
        for chunk in chunks
    )
    return np.concatenate([matrix.argmin(axis=1) for matrix in squared_distances])


def _run_block_kmeans(sites: pd.DataFrame) -> pd.DataFrame:
    """Run Lloyd's algorithm from the current assignments. A turf that would become empty keeps its closest site."""
    sites = sites.sort_values(["x", "y"])
    x = sites["x"].to_numpy()
    y = sites["y"].to_numpy()
    weight = sites["weight"].to_numpy()
    turf_ids, labels = np.unique(sites["turf"].to_numpy(), return_inverse=True)
    while True:
        turf_weight = np.bincount(labels, weight)
        centre_x = np.bincount(labels, weight * x) / turf_weight
        centre_y = np.bincount(labels, weight * y) / turf_weight
        nearest = _find_nearest_centres(x, y, centre_x, centre_y)
        current_distance = np.hypot(x - centre_x[labels], y - centre_y[labels])
        nearest_distance = np.hypot(x - centre_x[nearest], y - centre_y[nearest])
        should_move = current_distance - nearest_distance > _TOLERANCE_METRES / 2
        for emptied_label in np.setdiff1d(labels, labels[~should_move]):
            should_move[
                np.where(labels == emptied_label, current_distance, np.inf).argmin()
            ] = False
        if not should_move.any():
            return sites.assign(
                turf=turf_ids[labels],
                centre_x=centre_x[labels],
                centre_y=centre_y[labels],
            )
        labels = np.where(should_move, nearest, labels)


def _run_kmeans(sites: DataFrame, turfs_per_block: int) -> DataFrame:
    """Run k-means on each block of ``turfs_per_block`` turfs, ordered by ``place``, and add the turf centres."""
    blocks = sites.selectExpr(
        *_SITE_COLUMNS,
        "turf",
        f"place DIV {turfs_per_block} AS block",
        "0D AS centre_x",
        "0D AS centre_y",
    )
    partitioned = blocks.repartition(
        get_parallelism(sites.sparkSession), "grp", "block"
    )
    return (
        partitioned.groupBy("grp", "block")
        .applyInPandas(_run_block_kmeans, blocks.schema)
        .drop("block")
    )


def _with_z_order_rank(
    df: DataFrame, u: Column, v: Column, tiebreak_col: str
) -> DataFrame:
    """Add ``place``, each row's rank within its group along a Z-order curve over (u, v)."""
    with_coords = df.withColumns({"u": u, "v": v})
    group_bounds = with_coords.groupBy("grp").agg(
        F.min("u").alias("min_u"),
        F.min("v").alias("min_v"),
        expr("greatest(max(u) - min(u), max(v) - min(v), 1)").alias("span"),
    )
    z = z_order(col("u"), col("v"), col("min_u"), col("min_v"), col("span"))
    with_z = skew_join(with_coords, group_bounds, ["grp"]).select(
        *df.columns, z.alias("z")
    )
    return with_row_index(with_z, ["grp"], ["z", tiebreak_col], "place").drop("z")


def _aggregate_sites(points: DataFrame) -> DataFrame:
    return points.groupBy("grp", "x", "y").agg(
        count("*").alias("weight"), F.min("id").alias("first_id")
    )


def _rank_sites_distributed(points: DataFrame) -> DataFrame:
    """Return the sites with their Z-order rank (``place``) and their group's ``n_sites`` and ``n_points``."""
    sites = materialize(_aggregate_sites(points))
    group_sizes = sites.groupBy("grp").agg(
        count("*").alias("n_sites"), F.sum("weight").alias("n_points")
    )
    return _with_z_order_rank(
        skew_join(sites, group_sizes, ["grp"]), col("x"), col("y"), "first_id"
    )


def _rank_sites_locally(points: DataFrame) -> DataFrame:
    """Like ``_rank_sites_distributed`` but with a single shuffle, for groups small enough to sort in one task."""
    window = Window.partitionBy("grp")
    west, east, south, north = (
        agg_fn(axis).over(window) for axis in "xy" for agg_fn in (F.min, F.max)
    )
    with_bounds = _aggregate_sites(
        points.where("grp IS NOT NULL").repartition("grp")
    ).withColumns(
        {
            "n_sites": count("*").over(window),
            "n_points": F.sum("weight").over(window),
            "west": west,
            "south": south,
            "span": greatest(east - west, north - south, lit(1)),
        }
    )
    with_z = with_bounds.withColumn(
        "z", z_order(*map(col, ("x", "y", "west", "south", "span")))
    )
    return with_z.withColumn(
        "place", row_number().over(window.orderBy("z", "first_id")).cast("long") - 1
    )


def _assign_initial_turfs(
    points: DataFrame, turf_size: int, sorted_rows: int
) -> DataFrame:
    """Assign each group's sites to initial turfs in equal ranges of the Z-order curve."""
    unskewed, skewed = split_skewed_keys(points, ["grp"], sorted_rows)
    ranked = (
        _rank_sites_locally(unskewed)
        if skewed is None
        else union_all([_rank_sites_locally(unskewed), _rank_sites_distributed(skewed)])
    )
    with_turf_count = ranked.withColumn(
        "n_turfs", least(ceil(col("n_points") / turf_size), "n_sites").cast("int")
    )
    return with_turf_count.selectExpr(
        *_SITE_COLUMNS, "place * n_turfs DIV n_sites AS turf"
    ).withColumn("place", col("turf"))


def _find_neighbouring_turfs(turfs: DataFrame) -> DataFrame:
    """Pair each turf with its group's centres within radius ``reach``, using a grid join sized to that radius."""
    with_cell_size = turfs.withColumn(
        "side", expr("power(2, ceil(log2(greatest(reach, 1))))")
    )
    cell_coords = {
        "cx": expr("floor(centre_x / side)"),
        "cy": expr("floor(centre_y / side)"),
    }
    search_cells = (
        with_cell_size.withColumns(cell_coords)
        .withColumn("cx", expr("explode(sequence(cx - 1, cx + 1))"))
        .withColumn("cy", expr("explode(sequence(cy - 1, cy + 1))"))
    )
    cell_key = ["grp", "side", "cx", "cy"]
    centres = (
        skew_join(turfs, with_cell_size.select("grp", "side").distinct(), ["grp"])
        .withColumns(cell_coords)
        .selectExpr(
            *cell_key, "turf AS rival", "centre_x AS rival_x", "centre_y AS rival_y"
        )
    )
    neighbours = search_cells.join(centres, cell_key).where(
        "hypot(centre_x - rival_x, centre_y - rival_y) <= reach"
    )
    return neighbours.select(*_TURF_KEY, "rival", "rival_x", "rival_y")


def _with_next_turf(sites: DataFrame) -> DataFrame:
    """Add ``next_turf``: the nearest turf in the whole group, unless the reassignment would leave a turf empty."""
    with_distance = sites.withColumn(
        "to_own", expr("hypot(x - centre_x, y - centre_y)")
    )
    # Only a centre within twice a turf's radius can be closer to one of its sites.
    turfs = materialize(
        with_distance.groupBy(*_TURF_KEY, "centre_x", "centre_y").agg(
            (2 * F.max("to_own")).alias("reach")
        )
    )
    proposed_moves = (
        with_distance.join(_find_neighbouring_turfs(turfs), _TURF_KEY)
        .withColumn("to_rival", expr("hypot(x - rival_x, y - rival_y)"))
        .where(col("to_own") - col("to_rival") > _TOLERANCE_METRES)
        .groupBy("grp", "first_id")
        .agg(min_by("rival", struct("to_rival", "rival")).alias("wish"))
    )
    with_moves = with_distance.join(proposed_moves, ["grp", "first_id"], "left")
    pinned_site = expr(
        "min_by(first_id, struct(wish IS NOT NULL, to_own, first_id))"
    ).alias("keeper")
    with_pinned_site = with_moves.join(
        with_moves.groupBy(*_TURF_KEY).agg(pinned_site), _TURF_KEY
    )
    return with_pinned_site.selectExpr(
        *sites.columns, "if(first_id = keeper, turf, coalesce(wish, turf)) AS next_turf"
    )


def _reassign_sites(sites: DataFrame, angle: float) -> DataFrame:
    """Move each site to its ``next_turf`` and re-rank the turfs along a Z-order curve rotated by ``angle``."""
    x, y = col("centre_x"), col("centre_y")
    u = x * math.cos(angle) - y * math.sin(angle)
    v = x * math.sin(angle) + y * math.cos(angle)
    turf_ranks = _with_z_order_rank(
        sites.select(*_TURF_KEY, x, y).distinct(), u, v, "turf"
    )
    return sites.selectExpr(*_SITE_COLUMNS, "next_turf AS turf").join(
        turf_ranks.select(*_TURF_KEY, "place"), _TURF_KEY
    )


def _iterate_to_convergence(sites: DataFrame, turfs_per_block: int) -> DataFrame:
    """Alternate per-block k-means and cross-block reassignment until every group converges."""
    is_single_block = col("n_turfs") <= turfs_per_block
    converged, angle = [], 0.0
    while True:
        clustered = materialize(_run_kmeans(sites, turfs_per_block))
        multi_block_sites = clustered.where(~is_single_block)
        converged.append(clustered.where(is_single_block))
        if multi_block_sites.isEmpty():
            return union_all(converged)

        assignments = materialize(_with_next_turf(multi_block_sites))
        unconverged_groups = (
            assignments.where("next_turf != turf").select("grp").distinct()
        )
        converged.append(
            skew_join(assignments, unconverged_groups, ["grp"], "left_anti").drop(
                "next_turf"
            )
        )
        if unconverged_groups.isEmpty():
            return union_all(converged)

        # Rotate the curve so that block boundaries shift between iterations.
        angle += _GOLDEN_ANGLE
        sites = _reassign_sites(
            skew_join(assignments, unconverged_groups, ["grp"], "left_semi"), angle
        )


def split_into_turfs(
    points: DataFrame,
    group_col: str,
    id_col: str,
    turf_size: int,
    turfs_per_block: int = TURFS_PER_BLOCK,
) -> DataFrame:
    """Assign each point to a turf, adding ``n_turfs``, ``turf_no`` and the turf's ``centre_x`` and ``centre_y``.

    A group of n rows gets ceil(n / turf_size) turfs, capped at its number of distinct points. Turfs are numbered
    from 0 in order of their lowest id. An id must not occur at two different points within a group.
    """
    input_points = points.selectExpr(f"{group_col} AS grp", f"{id_col} AS id", "x", "y")
    sites = _iterate_to_convergence(
        _assign_initial_turfs(input_points, turf_size, turf_size * turfs_per_block),
        turfs_per_block,
    )
    turf_numbers = with_row_index(
        sites.groupBy(*_TURF_KEY).agg(F.min("first_id").alias("lowest")),
        ["grp"],
        ["lowest"],
    )
    turfs = sites.join(turf_numbers, _TURF_KEY).selectExpr(
        f"grp AS {group_col}",
        "x",
        "y",
        "n_turfs",
        "int(row_index) AS turf_no",
        "centre_x",
        "centre_y",
    )
    return points.join(turfs, [group_col, "x", "y"]).select(
        *points.columns, "n_turfs", "turf_no", "centre_x", "centre_y"
    )
