"""Stored tables whose ``geom`` column has a declared geometry type and coordinate reference system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, raise_error, when, xxhash64

from rollgap.functions.geometry import (
    POINT_TYPE,
    SHAPE_TYPE,
    XY_BOUNDS,
    bounds,
    z_order,
)
from rollgap.functions.projection import is_geographic
from rollgap.sources.warehouse import Warehouse

# A "multipolygon" column also accepts single polygons; a "polygon" column accepts only single polygons.
_GEOMETRY_TYPES = {
    "point": POINT_TYPE,
    "polygon": SHAPE_TYPE,
    "multipolygon": SHAPE_TYPE,
}

_HALF_GLOBE_DEGREES = 180.0
_HALF_GLOBE_METRES = 2e7


def declare_geometry(df: DataFrame, kind: str, srid: int) -> DataFrame:
    """Record the geometry type and SRID in the ``geom`` column's metadata, and fail the job on any mismatched row."""
    if (actual_type := dict(df.dtypes).get("geom")) != _GEOMETRY_TYPES[kind]:
        raise ValueError(
            f"a {kind} table needs a geom column of type {_GEOMETRY_TYPES[kind]}, not {actual_type}"
        )
    geom = col("geom")
    validation = when(
        ~col("srid").eqNullSafe(srid),
        raise_error(f"refused a row that is not in SRID {srid}"),
    )
    if kind == "polygon":
        validation = validation.when(
            array_size(geom) != 1, raise_error("refused a row that is not one polygon")
        )
    return df.withColumn("geom", validation.otherwise(geom)).withMetadata(
        "geom", {"kind": kind, "srid": srid}
    )


@dataclass(frozen=True)
class GeoTable:
    """A geometry table optimized for bounding-box queries.

    Rows include their bounding box and are written in Z-order, so that queries can use Parquet statistics to skip
    files and pages outside the query box.
    """

    warehouse: Warehouse
    name: str
    kind: str
    srid: int

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.warehouse.replace(self.name, self._laid_out(df))

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` idempotently, once per tag. The first append creates the table."""
        if self.warehouse.exists(self.name):
            self.read()
        self.warehouse.append(self.name, self._laid_out(df), tag=tag)

    def read(self) -> DataFrame:
        """Read the table, raising ``ValueError`` if its stored geometry type or SRID does not match."""
        df = self.warehouse.read(self.name)
        if (metadata := df.schema["geom"].metadata) != {
            "kind": self.kind,
            "srid": self.srid,
        }:
            raise ValueError(
                f"{self.name} was declared as {metadata}, not as {self.kind} in SRID {self.srid}"
            )
        return df

    def search(
        self, min_x: float, min_y: float, max_x: float, max_y: float
    ) -> DataFrame:
        """Return the rows whose bounding box intersects the query box, edges included."""
        overlaps_x = (col("max_x") >= min_x) & (col("min_x") <= max_x)
        return self.read().filter(
            overlaps_x & (col("max_y") >= min_y) & (col("min_y") <= max_y)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        geom = col("geom")
        bbox_cols = (
            [geom[name[-1]].alias(name) for name in XY_BOUNDS]
            if self.kind == "point"
            else bounds(geom)
        )
        half_extent = (
            _HALF_GLOBE_DEGREES if is_geographic(self.srid) else _HALF_GLOBE_METRES
        )
        return (
            declare_geometry(df, self.kind, self.srid)
            .select("*", *bbox_cols)
            .withColumn(
                "_z",
                z_order(
                    col("min_x"),
                    col("min_y"),
                    -half_extent,
                    -half_extent,
                    2 * half_extent,
                ),
            )
            # Salt with a row hash so that a skewed location can be split across several files.
            .repartitionByRange("_z", xxhash64(*df.columns))
            .sortWithinPartitions("_z")
            .drop("_z")
        )
