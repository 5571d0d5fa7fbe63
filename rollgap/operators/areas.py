"""Point-in-polygon as an equi-join on grid cells.

Each polygon is indexed on a grid whose resolution matches its size. A cell stores only the edges that touch it and
the crossing parity of the rest, so a point is tested against a few edges regardless of the boundary's length, and
against none in interior cells. No vertex is moved or added, so points on a boundary are detected exactly.

The cost per lookup and the size of a cell's row scale with the number of overlapping features, not with the points.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
)

from rollgap.operators.skew import skew_join
from rollgap.runtime import BROADCAST_BYTES, checkpoint_measured, get_parallelism

_EDGE_BYTES = 56
_PIECE_BYTES = 120

# Up to this many grids, shuffling full rows is cheaper than looking up distinct coordinates and joining back.
_MAX_PROBED_GRIDS = 2

# Cells are 4^level wide, so that division is exact and a layer needs few grids.
_GRID_LEVEL_SQL = """
    int(round(log(4, greatest(
        array_max(polygon[0].x) - array_min(polygon[0].x), array_max(polygon[0].y) - array_min(polygon[0].y), 1e-6
    ) / sqrt(size(flatten(polygon)) * {cells_per_vertex}))))
"""

# Ray casting: count the edges crossed by an eastward ray from the point; the count is null on an edge. Edges east of
# the cell form chains, and a chain is crossed an odd number of times if exactly one endpoint lies north of the point.
# Those endpoints belong to edges that exit the grid column, in this cell (`exit_y`) or further north (`crossings`).
_CONTAINING_PIECES_SQL = """
    filter({pieces}, piece -> coalesce(
        aggregate(piece.edges, piece.crossings, (n, e) -> CASE
            WHEN {y} > e.north THEN n
            WHEN {y} < e.south THEN if(e.exit_y > {y}, n + 1, n)
            ELSE if(e.exit_y > {y}, n + 1, n) + CASE
                WHEN (e.north_x - e.south_x) * ({y} - e.south) > (e.north - e.south) * ({x} - e.south_x)
                    THEN if({y} < e.north, 1, 0)
                WHEN (e.north_x - e.south_x) * ({y} - e.south) < (e.north - e.south) * ({x} - e.south_x)
                    OR ({x} - e.south_x) * ({x} - e.north_x) > 0 THEN 0
            END
        END) % 2 = 1,
        {include_border}
    )).id
"""

_EDGE_STRUCT_SQL = """struct(
    least(y1, y2) AS south, if(y1 <= y2, x1, x2) AS south_x,
    greatest(y1, y2) AS north, if(y1 <= y2, x2, x1) AS north_x,
    if(leaves, y2, NULL) AS exit_y
)"""


def _is_finite(x: str, y: str) -> str:
    """Return a SQL predicate that rejects NaN and infinity, which would otherwise be floored into a valid cell."""
    return f"abs({x}) + abs({y}) < 1e15"


def explode_ring_edges(rings: DataFrame) -> DataFrame:
    """Explode the ``ring`` column into one row per edge, from its west endpoint (x1, y1) to its east one (x2, y2).

    ``eastward`` is true if the ring traverses the edge in that direction.
    """
    passthrough_cols = [name for name in rings.columns if name != "ring"]
    vertex_pairs = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    return rings.selectExpr(*passthrough_cols, vertex_pairs).selectExpr(
        *passthrough_cols,
        "least(a.x, b.x) AS x1",
        "if(a.x <= b.x, a.y, b.y) AS y1",
        "greatest(a.x, b.x) AS x2",
        "if(a.x <= b.x, b.y, a.y) AS y2",
        "a.x <= b.x AS eastward",
    )


def _build_boundary_cells(
    layer: DataFrame, id_col: str, srid: int, cells_per_vertex: float
) -> DataFrame:
    """Collect, per polygon and cell, the ``edges`` whose bounding boxes touch the cell.

    ``leaving`` counts the edges that exit the grid column, each in the lowest cell it touches.
    """
    geom = f"if(srid = {srid}, geom, raise_error(concat('expected a layer in SRID {srid}, not ', srid)))"
    n_partitions = get_parallelism(layer.sparkSession)
    rings = (
        layer.selectExpr(f"{id_col} AS id", f"posexplode({geom}) AS (part, polygon)")
        .repartition(n_partitions, "id", "part")
        .selectExpr(
            "*", f"{_GRID_LEVEL_SQL.format(cells_per_vertex=cells_per_vertex)} AS level"
        )
        .selectExpr(
            "id", "part", "level", "power(4, level) AS side", "explode(polygon) AS ring"
        )
    )
    return (
        explode_ring_edges(rings)
        .selectExpr("*", "explode(sequence(floor(x1 / side), floor(x2 / side))) AS cx")
        .repartition(n_partitions, "level", "cx")
        .selectExpr(
            "*",
            "floor(x2 / side) > cx AS leaves",
            "floor(least(y1, y2) / side) AS lowest",
        )
        .selectExpr(
            "*", "explode(sequence(lowest, floor(greatest(y1, y2) / side))) AS cy"
        )
        .groupBy("level", "cx", "id", "part", "cy")
        .agg(
            expr(f"collect_list({_EDGE_STRUCT_SQL}) AS edges"),
            expr("count_if(leaves AND cy = lowest) AS leaving"),
        )
    )


def _build_cell_covering(boundary_cells: DataFrame) -> DataFrame:
    """Return one row per boundary or interior cell, with the ``pieces`` of all polygons that overlap it."""
    north_to_south = "OVER (PARTITION BY level, cx, id, part ORDER BY cy DESC)"
    # Below an odd number of exiting edges, the grid column is inside the polygon down to the next boundary cell.
    pieces = (
        boundary_cells.selectExpr(
            "*",
            f"sum(leaving) {north_to_south} AS passed",
            f"lead(cy) {north_to_south} AS next",
        )
        .selectExpr(
            "*", "explode(sequence(if(passed % 2 = 1, next + 1, cy), cy)) AS filled"
        )
        .selectExpr(
            "level",
            "cx",
            "filled AS cy",
            "id",
            "int(if(filled = cy, passed - leaving, passed)) AS crossings",
            "if(filled = cy, edges, array()) AS edges",
        )
    )
    return pieces.groupBy("level", "cx", "cy").agg(
        expr("collect_list(struct(id, crossings, edges)) AS pieces"),
        expr(f"sum({_PIECE_BYTES} + {_EDGE_BYTES} * size(edges)) AS n_bytes"),
    )


class AreaIndex:
    """A reusable grid index over a polygon layer with ``geom``, ``srid`` and a unique id.

    Grids are broadcast as long as their total size fits in ``broadcast_bytes``. If all of them fit, a lookup needs no
    shuffle; otherwise the point rows are shuffled once or twice. Increasing ``cells_per_vertex`` makes the index
    larger and each lookup cheaper.
    """

    def __init__(
        self,
        layer: DataFrame,
        id_col: str,
        srid: int,
        broadcast_bytes: int = BROADCAST_BYTES,
        cells_per_vertex: float = 0.25,
    ):
        self.id_col = id_col
        cells = _build_cell_covering(
            _build_boundary_cells(layer, id_col, srid, cells_per_vertex)
        )
        self._cells, metrics = checkpoint_measured(
            cells, levels=collect_set("level"), n_bytes=F.sum("n_bytes")
        )
        levels = sorted(metrics["levels"])
        n_broadcast = len(metrics["levels"])
        if (metrics["n_bytes"] or 0) > broadcast_bytes:
            level_bytes = dict(self._cells.groupBy("level").sum("n_bytes").collect())
            levels.sort(key=level_bytes.get)
            n_broadcast = sum(
                total <= broadcast_bytes
                for total in accumulate(map(level_bytes.get, levels))
            )
        self._broadcast_levels = levels[:n_broadcast]
        self._shuffled_levels = levels[n_broadcast:]

    def lookup(
        self,
        points: DataFrame,
        x: str,
        y: str,
        *,
        include_border: bool,
        output: str = "areas",
    ) -> DataFrame:
        """Add an array column with the ids of the features that contain each point."""

        def containing_ids(*columns: str) -> Column:
            pieces = " || ".join(f"coalesce({name}, array())" for name in columns)
            return expr(
                _CONTAINING_PIECES_SQL.format(
                    pieces=pieces, x=x, y=y, include_border=include_border
                )
            )

        result = points.withColumn(output, array())
        if 0 < len(self._shuffled_levels) <= _MAX_PROBED_GRIDS:
            for level in self._shuffled_levels:
                joined = self._with_pieces(result, x, y, level)
                result = joined.withColumn(
                    output, array_union(output, containing_ids("_pieces"))
                ).drop("_pieces")
        elif self._shuffled_levels or not self._broadcast_levels:
            result = self._shuffled_lookup(
                points, x, y, containing_ids("pieces"), output
            )
        piece_cols = [f"_pieces{i}" for i in range(len(self._broadcast_levels))]
        for name, level in zip(piece_cols, self._broadcast_levels):
            cells = self._cells.filter(f"level = {level}").selectExpr(
                "cx AS _cx", "cy AS _cy", f"pieces AS {name}"
            )
            cell_size = f"{4.0**level!r}D"
            in_cell = expr(
                f"_cx = floor({x} / {cell_size}) AND _cy = floor({y} / {cell_size}) AND {_is_finite(x, y)}"
            )
            result = result.join(broadcast(cells), in_cell, "left").drop("_cx", "_cy")
        return (
            result.withColumn(
                output, array_union(output, containing_ids(*piece_cols))
            ).drop(*piece_cols)
            if piece_cols
            else result
        )

    def join(
        self, points: DataFrame, x: str, y: str, *, include_border: bool
    ) -> DataFrame:
        """Return one row per point and containing feature, with the feature's id."""
        return self._explode(points, x, y, include_border, "areas")

    def clip(
        self, points: DataFrame, x: str, y: str, *, include_border: bool
    ) -> DataFrame:
        """Return the points contained in at least one feature, without duplicating rows."""
        return self._explode(points, x, y, include_border, "slice(areas, 1, 1)").drop(
            self.id_col
        )

    def _with_pieces(self, points: DataFrame, x: str, y: str, level: int) -> DataFrame:
        """Add the ``_pieces`` of each point's cell in a grid that is too large to broadcast."""
        cells = self._cells.filter(f"level = {level}").selectExpr(
            "cx AS _cx", "cy AS _cy", "pieces AS _pieces"
        )
        cx, cy = (
            f"if({_is_finite(x, y)}, floor({axis} / {4.0**level!r}D), NULL)"
            for axis in (x, y)
        )
        keyed_points = points.selectExpr("*", f"{cx} AS _cx", f"{cy} AS _cy")
        return skew_join(
            keyed_points, cells.hint("merge"), ["_cx", "_cy"], "left"
        ).drop("_cx", "_cy")

    def _shuffled_lookup(
        self, points: DataFrame, x: str, y: str, containing_ids: Column, output: str
    ) -> DataFrame:
        """Look up the distinct coordinates in all non-broadcast grids with one join, then join the ids back."""
        levels = lit(self._shuffled_levels).cast("array<int>")
        coords = (
            points.select(x, y)
            .filter(_is_finite(x, y))
            .distinct()
            .withColumn("level", explode(levels))
        )
        probes = coords.selectExpr(
            "*",
            f"floor({x} / power(4, level)) AS cx",
            f"floor({y} / power(4, level)) AS cy",
        )
        matches = (
            skew_join(probes, self._cells.hint("merge"), ["level", "cx", "cy"])
            .select(x, y, explode_outer(containing_ids).alias("_id"))
            .filter("_id IS NOT NULL")
            .groupBy(x, y)
            .agg(collect_set("_id").alias("_ids"))
        )
        result = skew_join(points, matches, [x, y], "left").withColumn(
            output, coalesce("_ids", array())
        )
        return result.select(*dict.fromkeys([*points.columns, output]))

    def _explode(
        self, points: DataFrame, x: str, y: str, include_border: bool, ids_expr: str
    ) -> DataFrame:
        # A non-outer explode would make Catalyst copy the containment test into a filter and evaluate it three times.
        with_areas = self.lookup(points, x, y, include_border=include_border)
        exploded = with_areas.select(
            *points.columns, explode_outer(expr(ids_expr)).alias(self.id_col)
        )
        return exploded.filter(col(self.id_col).isNotNull())
