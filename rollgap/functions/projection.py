"""Conversion between longitude/latitude and the state grid in metres. See Snyder, *Map Projections: A Working Manual*."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    atan2,
    atanh,
    cos,
    degrees,
    exp,
    floor,
    hypot,
    log,
    radians,
    sin,
    tan,
    when,
)

from rollgap.functions.geometry import is_valid_lonlat, make_vertex

WGS84 = 4326
NAD83 = 4269
STATE_GRID = 3081

# The GRS80 ellipsoid: semi-major axis in metres, and flattening.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)

# Coefficients of sin 2χ, sin 4χ, sin 6χ and sin 8χ in the series from conformal to geodetic latitude.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def _isometric_latitude(lat: float) -> float:
    sin_phi = math.sin(math.radians(lat))
    return math.atanh(sin_phi) - _E * math.atanh(_E * sin_phi)


def _parallel_radius(lat: float) -> float:
    phi = math.radians(lat)
    return SEMI_MAJOR_AXIS * math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic projection on GRS80 with two northern standard parallels. Angles are in degrees."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    false_easting: float
    false_northing: float

    @cached_property
    def _cone(self) -> float:
        south, north = self.parallels
        log_radius_ratio = math.log(_parallel_radius(south) / _parallel_radius(north))
        return log_radius_ratio / (
            _isometric_latitude(north) - _isometric_latitude(south)
        )

    @cached_property
    def _equator_radius(self) -> float:
        south = self.parallels[0]
        return (
            _parallel_radius(south)
            / self._cone
            * math.exp(self._cone * _isometric_latitude(south))
        )

    @cached_property
    def _apex_northing(self) -> float:
        return self.false_northing + self._equator_radius * math.exp(
            -self._cone * _isometric_latitude(self.origin_lat)
        )

    def forward(self, lon: Column, lat: Column) -> Column:
        """Project a longitude and latitude to a point in metres."""
        phi = radians(lat)
        isometric_lat = -log(tan(radians(90 - lat) / 2)) - _E * atanh(_E * sin(phi))
        radius = self._equator_radius * exp(-self._cone * isometric_lat)
        delta_lon = (
            when(lon > self.origin_lon + 180, lon - 360).otherwise(lon)
            - self.origin_lon
        )
        theta = self._cone * radians(delta_lon)
        return make_vertex(
            self.false_easting + radius * sin(theta),
            self._apex_northing - radius * cos(theta),
        )

    def inverse(self, x: Column, y: Column) -> Column:
        """Convert an easting and northing to a longitude/latitude point."""
        dx = x - self.false_easting
        dy = self._apex_northing - y
        conformal_lat = math.pi / 2 - 2 * atan(
            F.pow(hypot(dx, dy) / self._equator_radius, 1 / self._cone)
        )
        phi = conformal_lat
        for order, coefficient in enumerate(_LATITUDE_SERIES, start=1):
            phi = phi + coefficient * sin(2 * order * conformal_lat)
        lon = self.origin_lon + degrees(atan2(dx, dy)) / self._cone
        return make_vertex(when(lon < -180, lon + 360).otherwise(lon), degrees(phi))


# Projection parameters for SRID 3081.
STATE_PROJECTION = LambertConic(
    parallels=(27 + 25 / 60, 34 + 55 / 60),
    origin_lat=31 + 10 / 60,
    origin_lon=-100.0,
    false_easting=1_000_000.0,
    false_northing=1_000_000.0,
)


def to_metres(lon: Column, lat: Column) -> Column:
    """Project a longitude and latitude onto the state grid. Invalid coordinates return null."""
    return when(is_valid_lonlat(lon, lat), STATE_PROJECTION.forward(lon, lat))


def is_geographic(srid: int) -> bool:
    """Check whether a supported SRID is geographic (in degrees). NAD83 and WGS84 are treated as equivalent."""
    if srid not in (WGS84, NAD83, STATE_GRID):
        raise ValueError(f"SRID {srid} is not supported")
    return srid != STATE_GRID


def web_tile(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a point."""
    normalized_x = (lon + 180) / 360
    normalized_y = (1 - asinh(tan(radians(lat))) / math.pi) / 2
    return floor(normalized_x * 2**zoom).cast("int"), floor(
        normalized_y * 2**zoom
    ).cast("int")
