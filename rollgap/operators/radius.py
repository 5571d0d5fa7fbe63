"""Fixed-radius neighbour queries on points (``x``, ``y``), implemented as equi-joins on grid cells.

Coincident points are first deduplicated into one weighted *site*. A *probe* is a query point paired with one of the
cells that its search circle touches. Probes are compared with individual sites only in sparse cells. A dense cell is
tested as a whole using its bounding box, and subdivided where the circle's boundary crosses it, so a hotspot never
generates all of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from rollgap.operators.components import connected_components, relabel
from rollgap.operators.skew import skew_join, split_skewed_keys
from rollgap.runtime import checkpoint, materialize, union_all

MAX_SITES_PER_CELL = 64

_SUBDIVISION_FACTOR = 4
_MIN_CELL_SIDE = 1e-6


@dataclass(frozen=True)
class _Grid:
    """A square grid for radius searches. Only points with equal values in the ``by`` columns can match."""

    radius: float
    side: float
    by: Sequence[str] = ()

    @property
    def cell(self) -> list[str]:
        """The key columns that identify a cell."""
        return [*self.by, "cx", "cy"]

    def place(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Add the indices of the cell that contains each point."""
        return points.withColumns(
            {"cx": self._number(col(x)), "cy": self._number(col(y))}
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per cell that intersects the bounding box of its search circle."""
        padded_radius = self.radius * (1 + 1e-9)
        for name, coordinate in (("cx", col("x")), ("cy", col("y"))):
            cell_indices = sequence(
                self._number(coordinate - padded_radius),
                self._number(coordinate + padded_radius),
            )
            points = points.withColumn(name, explode(cell_indices))
        return points

    def reaches(self, dx: str, dy: str) -> Column:
        """Test whether an offset is within the radius. Shared by boxes and sites to keep their results consistent."""
        return expr(f"({dx}) * ({dx}) + ({dy}) * ({dy})") <= float(self.radius) ** 2

    def _number(self, coordinate: Column) -> Column:
        return floor(coordinate / float(self.side))


def _make_four_cell_grid(radius: float) -> _Grid:
    """Return a grid sized so that a search circle touches four cells."""
    return _Grid(radius, max(2 * radius, _MIN_CELL_SIDE))


def _aggregate_sites(
    points: DataFrame,
    by: Sequence[str] = (),
    *aggregates: Column,
    weight: str | None = None,
) -> DataFrame:
    total_weight = F.sum(weight) if weight else count("*")
    return materialize(
        points.groupBy(*by, "x", "y").agg(total_weight.alias("weight"), *aggregates)
    ).dropna(subset=["x", "y"])


def _classify_probes(
    probes: DataFrame, sites: DataFrame, grid: _Grid, any_site_will_do: bool
) -> DataFrame:
    """Return the probes whose circle intersects the bounding box of their cell's sites, with its total ``weight``.

    ``decided`` is true if the circle contains the whole box or, with ``any_site_will_do``, one of two sample sites.
    """
    site = struct("site_x", "site_y")
    cell_stats = sites.groupBy(*grid.cell).agg(
        F.sum("weight").alias("weight"),
        F.min("site_x").alias("west"),
        F.max("site_x").alias("east"),
        F.min("site_y").alias("south"),
        F.max("site_y").alias("north"),
        F.min(site).alias("one"),
        F.max(site).alias("other"),
    )
    intersects_box = grid.reaches(
        "greatest(west - x, x - east, 0)", "greatest(south - y, y - north, 0)"
    )
    if any_site_will_do:
        is_decided = grid.reaches("x - west", "y - one.site_y") | grid.reaches(
            "x - east", "y - other.site_y"
        )
    else:
        is_decided = grid.reaches(
            "greatest(x - west, east - x)", "greatest(y - south, north - y)"
        )
    candidates = skew_join(probes, cell_stats, grid.cell).filter(intersects_box)
    return materialize(
        candidates.select(*probes.columns, "weight", is_decided.alias("decided")).hint(
            "rebalance"
        )
    )


def _expand_to_subcells(probes: DataFrame) -> DataFrame:
    for name in ("cx", "cy"):
        first_subcell = col(name) * _SUBDIVISION_FACTOR
        probes = probes.withColumn(
            name,
            explode(sequence(first_subcell, first_subcell + (_SUBDIVISION_FACTOR - 1))),
        )
    return probes


def _find_radius_matches(
    probes: DataFrame,
    sites: DataFrame,
    grid: _Grid,
    cell_sites: int,
    one_per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per probe and site, or whole subcell, of its cell within the radius, with the matched ``weight``.

    With ``one_per``, the search only guarantees at least one match for each value of those columns that has any.
    """
    output_cols = [name for name in probes.columns if name not in ("cx", "cy")] + [
        "weight"
    ]
    sites = sites.selectExpr(*grid.by, "x AS site_x", "y AS site_y", "weight")
    matches = []
    while True:
        sparse_sites, dense_sites = split_skewed_keys(
            grid.place(sites, "site_x", "site_y"), grid.cell, cell_sites
        )
        matches.append(
            probes.join(sparse_sites, grid.cell)
            .filter(grid.reaches("x - site_x", "y - site_y"))
            .select(output_cols)
        )
        if dense_sites is None:
            return union_all(matches)

        sites = materialize(dense_sites)
        classified = _classify_probes(
            probes, sites, grid, any_site_will_do=bool(one_per)
        )
        decided = classified.filter("decided").select(output_cols)
        matches.append(decided)
        undecided = classified.filter("NOT decided").drop("weight", "decided")
        if one_per:
            undecided = skew_join(
                undecided, decided.select(*one_per).distinct(), one_per, "left_anti"
            )
        probes, grid = _expand_to_subcells(undecided), replace(
            grid, side=grid.side / _SUBDIVISION_FACTOR
        )


def flag_within_radius(
    points: DataFrame,
    id_col: str,
    targets: DataFrame,
    radius: float,
    output: str,
    cell_sites: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add a flag column that is 1 if any target point is within the radius (inclusive), and 0 otherwise."""
    # At this cell size a circle touches 1.5 cells on average. Dense cells are still subdivided as usual.
    grid = _Grid(radius, _SUBDIVISION_FACTOR * _make_four_cell_grid(radius).side)
    matches = _find_radius_matches(
        grid.probes(points.select(id_col, "x", "y")),
        _aggregate_sites(targets),
        grid,
        cell_sites,
        one_per=[id_col],
    )
    flags = matches.select(id_col).distinct().withColumn(output, lit(1))
    return (
        points.join(flags, id_col, "left")
        .fillna(0, [output])
        .select(*points.columns, output)
    )


def count_within_radius(
    points: DataFrame,
    radius: float,
    output: str,
    weight: str | None = None,
    cell_sites: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add the count, or total weight, of the rows within the radius, including the row itself.

    Rows with null coordinates are dropped.
    """
    grid = _make_four_cell_grid(radius)
    sites = _aggregate_sites(points, weight=weight)
    matches = _find_radius_matches(
        grid.probes(sites.select("x", "y")), sites, grid, cell_sites
    )
    counts = matches.groupBy("x", "y").agg(F.sum("weight").alias(output))
    return skew_join(points, counts, ["x", "y"]).select(*points.columns, output)


def link_within_radius(
    points: DataFrame,
    id_col: str,
    radius: float,
    by: Sequence[str] = (),
    cell_sites: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return sparse edges (``src``, ``dst``) with the same connectivity as all pairs within the radius with equal ``by``.

    A cell's diagonal is shorter than the radius, so all points in a cell are connected. Each is linked to the cell's
    minimum id, and a single pair within the radius is enough to link two cells.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    grid = _Grid(radius, 0.7 * radius, by)
    sites = grid.place(_aggregate_sites(points, by, F.min(id_col).alias("lowest")))
    cell_min_ids = sites.groupBy(*grid.cell).agg(F.min("lowest").alias("head"))
    intra_cell_edges = skew_join(
        grid.place(points.selectExpr(*by, "x", "y", f"{id_col} AS src")),
        cell_min_ids,
        grid.cell,
    )

    query_points = skew_join(sites, cell_min_ids, grid.cell).selectExpr(
        *by, "x", "y", "head AS src", "struct(cx, cy) AS home"
    )
    probes = (
        grid.probes(query_points)
        .withColumn("target", struct("cx", "cy"))
        .filter("target > home")
        .drop("home")
    )
    matches = _find_radius_matches(
        probes, sites, grid, cell_sites, one_per=["src", "target"]
    )
    inter_cell_edges = (
        matches.select(*by, "src", "target.*").distinct().join(cell_min_ids, grid.cell)
    )
    return union_all([intra_cell_edges, inter_cell_edges]).selectExpr(
        "src", "head AS dst"
    )


def cluster_dbscan(
    points: DataFrame, id_col: str, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN*, adding ``n_near`` and ``cluster_id`` (the minimum id of the connected core points, or -1 for noise)."""
    with_counts = checkpoint(count_within_radius(points, radius, "n_near"))
    is_core = col("n_near") >= min_points
    labels = connected_components(
        link_within_radius(with_counts.filter(is_core), id_col, radius)
    )
    labelled = relabel(
        with_counts.withColumn("cluster_id", col(id_col).cast("long")),
        labels,
        "cluster_id",
    )
    return labelled.withColumn(
        "cluster_id", when(is_core, col("cluster_id")).otherwise(-1)
    )
