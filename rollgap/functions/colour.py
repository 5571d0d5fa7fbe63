"""Colour map for heat map rendering."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, least, lit, when

N_COLOURS = 256

Ramp = tuple[tuple[float, float], ...]

# The "jet" colour map: (position, intensity) control points per channel, linearly interpolated.
JET: dict[str, Ramp] = {
    "red": ((0, 0), (0.35, 0), (0.66, 1), (0.89, 1), (1, 0.5)),
    "green": ((0, 0), (0.125, 0), (0.375, 1), (0.64, 1), (0.91, 0), (1, 0)),
    "blue": ((0, 0.5), (0.11, 1), (0.34, 1), (0.65, 0), (1, 0)),
}


def colour_index(value: Column) -> Column:
    """Map a value in [0, 1] to a colour index. Larger values are clamped to the last colour."""
    return least(floor(value * N_COLOURS), lit(N_COLOURS - 1)).cast("int")


def channel_intensity(index: Column, ramp: Ramp) -> Column:
    """Interpolate one channel's intensity at the given colour index."""
    position = index / (N_COLOURS - 1)
    segments = (
        when(position <= end, low + (position - start) / (end - start) * (high - low))
        for (start, low), (end, high) in pairwise(ramp)
    )
    return coalesce(*segments)
