"""Distance metrics for lon/lat coordinates: planar degrees and geodesic metres.

Metres are measured on the ellipsoid. A spherical model would be off by up to 0.5%, enough to change
which stops are within walking distance.
"""

import math
from enum import Enum

import numpy as np

# The GRS80 ellipsoid: equatorial radius in metres, and flattening.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257222101

_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_METRES_PER_EQUATOR_DEGREE = math.radians(EQUATORIAL_RADIUS)


class DistanceMetric(Enum):
    """A distance metric, with the bounds a spatial join needs to avoid missing candidates.

    ``DEGREES`` is Euclidean distance, treating longitude and latitude as equal units.
    """

    DEGREES = "degrees"
    METRES = "metres"

    def between(self, lon1: str, lat1: str, lon2: str, lat2: str) -> str:
        """Build SQL for the distance between two points in the same region.

        Metres use the haversine formula with the two local radii of curvature, which is compact
        enough for codegen. It is accurate to 0.1 mm up to 10 km, and to 10 cm up to 100 km.
        """
        if self is DistanceMetric.DEGREES:
            return f"sqrt(pow({lon2} - {lon1}, 2) + pow({lat2} - {lat1}, 2))"
        w = _curvature_term(f"({lat1} + {lat2}) / 2")
        lat_term = f"pow(sin(radians({lat2} - {lat1}) * {(1 - _ECCENTRICITY_SQUARED) / 2}D / {w}), 2)"
        lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
        haversine = (
            f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
        )
        return f"({2 * EQUATORIAL_RADIUS}D / sqrt({w}) * nanvl(asin(sqrt({haversine})), pi() / 2))"

    def lat_reach(self, distance: float) -> float:
        """Return the maximum latitude change over ``distance``, padded for floating-point error."""
        min_degree_length = (
            1
            if self is DistanceMetric.DEGREES
            else _METRES_PER_EQUATOR_DEGREE * (1 - _ECCENTRICITY_SQUARED)
        )
        return distance / min_degree_length + 1e-11

    def farthest_from(self, lon: float, lat: float) -> float:
        """Return an upper bound on the distance from a point to anywhere on the globe."""
        if self is DistanceMetric.DEGREES:
            return math.hypot(180 + abs(lon), 90 + abs(lat))
        return math.pi * EQUATORIAL_RADIUS

    def lon_weight(self, lat: str) -> str:
        """Build SQL for the length of a longitude degree in latitude degrees; never exactly 0."""
        if self is DistanceMetric.DEGREES:
            return "1D"
        clamped_lat = f"least(abs({lat}), 90D)"
        return f"(cos(radians({clamped_lat})) * {_curvature_term(clamped_lat)} / {1 - _ECCENTRICITY_SQUARED}D)"

    def stretch(self, south: str, north: str) -> str:
        """Build SQL for the maximum ratio between map scale factors within a latitude band."""
        if self is DistanceMetric.DEGREES:
            return "1D"
        min_abs_lat = f"greatest({south}, -({north}), 0D)"
        max_abs_lat = f"least(greatest({north}, -({south})), 90D)"
        return f"pow(cos(radians({min_abs_lat})) / cos(radians({max_abs_lat})), {1 + 3 * _ECCENTRICITY_SQUARED}D)"

    @property
    def resolution(self) -> float:
        """Floating-point tolerance within which two distances are considered equal."""
        return 1e-12 if self is DistanceMetric.DEGREES else 1e-6


DEGREES = DistanceMetric.DEGREES
METRES = DistanceMetric.METRES


def _curvature_term(lat: str) -> str:
    return f"(1 - {_ECCENTRICITY_SQUARED}D * pow(sin(radians({lat})), 2))"


def metres_per_lat_degree(lat: np.ndarray) -> np.ndarray:
    """Return the length in metres of one degree of latitude at ``lat``."""
    return (
        _METRES_PER_EQUATOR_DEGREE
        * (1 - _ECCENTRICITY_SQUARED)
        / (1 - _ECCENTRICITY_SQUARED * np.sin(np.radians(lat)) ** 2) ** 1.5
    )


def lon_weight(lat: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``METRES.lon_weight``."""
    return (
        np.cos(np.radians(lat))
        * (1 - _ECCENTRICITY_SQUARED * np.sin(np.radians(lat)) ** 2)
        / (1 - _ECCENTRICITY_SQUARED)
    )


def geodesic_distance_metres(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute the geodesic distance in metres between two points, at any range.

    Uses Lambert's formula for long lines (1942), with the correction moved under a square root to
    make it exact for short lines. It is accurate to 0.1 mm up to 100 km, and 0.001% up to 10,000 km.
    """
    beta1, beta2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    sin_sq_p = np.sin((beta1 + beta2) / 2) ** 2
    sin_sq_q = np.sin((beta2 - beta1) / 2) ** 2
    haversine = (
        sin_sq_q
        + np.cos(beta1) * np.cos(beta2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    )
    sigma = 2 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    haversine = haversine.clip(1e-300, 1 - 1e-15)
    x_term = (sigma - np.sin(sigma)) * sin_sq_p * (1 - sin_sq_q) / (1 - haversine)
    y_term = (sigma + np.sin(sigma)) * (1 - sin_sq_p) * sin_sq_q / haversine
    return EQUATORIAL_RADIUS * np.sqrt(
        sigma * (sigma - _ECCENTRICITY_SQUARED * (x_term + y_term) / 2)
    )
