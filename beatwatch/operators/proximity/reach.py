"""Coordinate system for proximity search: three spatial axes in metres, and time in microseconds.

Positions are 3D points on the sphere, so the poles and the date line need no special handling.
"""

import math
from typing import NamedTuple

from beatwatch.functions.clock import MICROS_PER_SECOND
from beatwatch.functions.geo import EARTH_RADIUS_M

SPATIAL_AXES = ("x", "y", "z")
AXES = (*SPATIAL_AXES, "t")

# Box width as a multiple of the search radius, chosen so that a target is replicated to only
# 1.3 boxes on average.
BOX_REACHES = 32


class Reach(NamedTuple):
    """Search range around a probe: a radius and a time window, with inclusive bounds."""

    metres: float
    seconds_before: int
    seconds_after: int

    @property
    def chord(self) -> float:
        """The chord length corresponding to a great-circle distance of ``metres``."""
        return 2 * EARTH_RADIUS_M * math.sin(self.metres / (2 * EARTH_RADIUS_M))

    def offsets(self, axis: str) -> tuple[float, float]:
        """Return the minimum and maximum allowed offset (target minus probe) along an axis."""
        if axis in SPATIAL_AXES:
            return -self.chord, self.chord
        return (
            -self.seconds_before * MICROS_PER_SECOND,
            self.seconds_after * MICROS_PER_SECOND,
        )

    def box_side(self, axis: str) -> float:
        """Return the side length of a box along an axis."""
        min_offset, max_offset = self.offsets(axis)
        return BOX_REACHES * max(-min_offset, max_offset, 1)

    def grain_side(self, axis: str) -> float:
        """Return a cell side length that keeps points in the same or face-adjacent cells in range."""
        min_offset, max_offset = self.offsets(axis)
        return (
            max_offset / 2.5
            if axis in SPATIAL_AXES
            else max(min(-min_offset, max_offset) // 2, 1)
        )
