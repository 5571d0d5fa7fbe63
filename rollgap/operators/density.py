"""Density surfaces stored as sparse tables of grid cells. A missing cell has a value of zero."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, log, rint

from rollgap.functions.colour import JET, Ramp, colour_index, channel_intensity

CELL_KEY = ["grid_row", "grid_col"]


@dataclass(frozen=True)
class Axis:
    """A range divided into equal-width cells. Each cell includes its lower edge; the last also includes ``high``."""

    low: float
    high: float
    cells: int

    @classmethod
    def spanning(cls, low: float, high: float, cells: int) -> Axis:
        """Create an axis between two values, padded by 0.5 on each side if they are equal."""
        return (
            cls(low, high, cells) if high > low else cls(low - 0.5, high + 0.5, cells)
        )

    @property
    def step(self) -> float:
        """The width of a cell."""
        return (self.high - self.low) / self.cells

    def edge(self, cell: Column) -> Column:
        """Return the lower edge of a cell."""
        return self.low + cell * self.step

    def cell(self, value: Column) -> Column:
        """Return the cell index of an in-range value, checked against the edge as division can round either way."""
        closest_edge = rint((value - self.low) / self.step).cast("int")
        return least(
            closest_edge - (value < self.edge(closest_edge)).cast("int"),
            lit(self.cells - 1),
        )


@dataclass(frozen=True)
class Grid:
    """A regular grid with rows running south to north and columns running west to east."""

    rows: Axis
    cols: Axis

    def description(self) -> dict[str, float]:
        """Return the bounds and dimensions needed to render the grid."""
        bounds = {
            "west": self.cols.low,
            "east": self.cols.high,
            "south": self.rows.low,
            "north": self.rows.high,
        }
        return {**bounds, "n_rows": self.rows.cells, "n_cols": self.cols.cells}


def point_extent(points: DataFrame, x: str, y: str) -> DataFrame:
    """Return the bounding box of the points as a single row."""
    return points.selectExpr(
        f"min({x}) AS min_x",
        f"min({y}) AS min_y",
        f"max({x}) AS max_x",
        f"max({y}) AS max_y",
    )


def build_covering_grid(
    points: DataFrame, x: str, y: str, n_rows: int, n_cols: int
) -> Grid:
    """Build a grid over the points' bounding box, or over a unit square centred on the origin if there are none."""
    min_x, min_y, max_x, max_y = (
        bound or 0.0 for bound in point_extent(points, x, y).first()
    )
    return Grid(
        Axis.spanning(min_y, max_y, n_rows), Axis.spanning(min_x, max_x, n_cols)
    )


def density_grid(points: DataFrame, x: str, y: str, grid: Grid) -> DataFrame:
    """Return the non-empty cells with their point count ``n`` and its natural logarithm ``log_n``."""
    cell_key = grid.rows.cell(F.col(y)).alias("grid_row"), grid.cols.cell(
        F.col(x)
    ).alias("grid_col")
    return (
        points.dropna(subset=[x, y])
        .groupBy(*cell_key)
        .agg(count("*").alias("n"))
        .withColumn("log_n", log("n"))
    )


def gaussian_weights(sigma: float) -> list[float]:
    """Return Gaussian weights for offsets 0, 1, 2, ... up to four standard deviations; the full kernel sums to 1."""
    kernel = [1.0] + [
        math.exp(-(offset**2) / (2 * sigma**2))
        for offset in range(1, int(4 * sigma + 0.5) + 1)
    ]
    return [weight / (2 * sum(kernel) - 1) for weight in kernel]


def _blur_along_axis(
    cells: DataFrame, axis: str, size: int, weights: list[float]
) -> DataFrame:
    def offset_lookup_sql(values: list[float]) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values)})[abs(offset)]"

    # Out-of-bounds positions replicate the edge cell, so it contributes their combined weight as well as its own.
    edge_weights = (
        [sum(weights[offset:]) for offset in range(len(weights))] if size > 1 else [1.0]
    )
    weight = f"if({axis} IN (0, {size - 1}), {offset_lookup_sql(edge_weights)}, {offset_lookup_sql(weights)})"
    radius = f"if(density = 0, 0, {len(weights) - 1})"
    offsets = f"explode(sequence(-least({radius}, {axis}), least({radius}, {size - 1} - {axis}))) AS offset"
    contributions = cells.selectExpr("*", offsets).selectExpr(
        *(f"{name} + offset AS {name}" if name == axis else name for name in CELL_KEY),
        "if(offset = 0, n, 0) AS n",
        f"density * {weight} AS density",
    )
    return contributions.groupBy(*CELL_KEY).agg(
        F.sum("n").alias("n"), F.sum("density").alias("density")
    )


def smooth_grid(cells: DataFrame, grid: Grid, sigma: float) -> DataFrame:
    """Apply a separable Gaussian blur to ``density``. The count ``n`` is not smoothed."""
    weights = gaussian_weights(sigma)
    return _blur_along_axis(
        _blur_along_axis(cells, "grid_row", grid.rows.cells, weights),
        "grid_col",
        grid.cols.cells,
        weights,
    )


def heat_map(points: DataFrame, x: str, y: str, grid: Grid, sigma: float) -> DataFrame:
    """Return the cells that contain a point or have a positive ``density`` (the smoothed log count)."""
    return smooth_grid(
        density_grid(points, x, y, grid).withColumnRenamed("log_n", "density"),
        grid,
        sigma,
    )


def fill_missing_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    """Densify the grid by filling missing cells with zeros."""
    n_cols = grid.cols.cells
    cell_ids = cells.sparkSession.range(grid.rows.cells * n_cols)
    all_cells = cell_ids.selectExpr(
        f"int(id DIV {n_cols}) AS grid_row", f"int(id % {n_cols}) AS grid_col"
    )
    return all_cells.join(cells, CELL_KEY, "left").fillna(0)


def with_scaled_density(cells: DataFrame) -> DataFrame:
    """Add ``scaled``: the density min-max scaled to [0, 1], or 0 if all cells are equal."""
    low, high = cells.selectExpr("min(density)", "max(density)").first()
    return cells.withColumn(
        "scaled", lit(0.0) if low == high else (F.col("density") - low) / (high - low)
    )


def colourize(
    cells: DataFrame, value_col: str = "density", ramps: dict[str, Ramp] = JET
) -> DataFrame:
    """Add ``colour_index``, the colour channels and an opaque ``alpha``. Values of 1 or more map to the last colour."""
    channels = {
        name: channel_intensity(F.col("colour_index"), ramp)
        for name, ramp in ramps.items()
    }
    return cells.withColumn("colour_index", colour_index(F.col(value_col))).withColumns(
        {**channels, "alpha": lit(1.0)}
    )


def georeference(cells: DataFrame, grid: Grid) -> DataFrame:
    """Add each cell's pixel position in a north-up image and its bounds."""
    row, col = F.col("grid_row"), F.col("grid_col")
    return cells.withColumns(
        {
            "image_row": grid.rows.cells - 1 - row,
            "image_col": col,
            "west": grid.cols.edge(col),
            "east": grid.cols.edge(col + 1),
            "south": grid.rows.edge(row),
            "north": grid.rows.edge(row + 1),
        }
    )
