"""Brute-force reference implementations of geometry and graph search, independent of the library.

A shape is a list of polygons, a polygon is a list of closed rings, and a ring is a list of (lon, lat).
"""

import math
import random
from fractions import Fraction
from functools import cache, reduce
from itertools import pairwise

import numpy as np

Point = tuple[float, float]
Shape = list[list[list[Point]]]

_A, _F = 6_378_137.0, 1 / 298.257222101
_B = _A * (1 - _F)


def geodesic(p: Point, q: Point) -> float:
    """Return the distance in metres on the GRS80 ellipsoid, using Vincenty's inverse method (1975)."""
    u1, u2 = (math.atan((1 - _F) * math.tan(math.radians(lat))) for lat in (p[1], q[1]))
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(q[0] - p[0])
    for _ in range(8):
        sin_sigma = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_sigma == 0:
            return 0.0
        cos_sigma = s1 * s2 + c1 * c2 * math.cos(lam)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * s1 * s2 / cos_sq_alpha if cos_sq_alpha > 1e-15 else 0.0
        )
        c = _F / 16 * cos_sq_alpha * (4 + _F * (4 - 3 * cos_sq_alpha))
        lam_term = cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1)
        lam = delta_lon + (1 - c) * _F * sin_alpha * (sigma + c * sin_sigma * lam_term)
    u_sq = cos_sq_alpha * (_A**2 - _B**2) / _B**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sigma_term = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return _B * a * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * sigma_term))


def contains_point(shape: Shape, point: Point) -> bool:
    """Run a boundary-inclusive point-in-polygon test in exact arithmetic on the decimal coordinates."""
    x, y = _to_fractions(point)
    for polygon in shape:
        inside_ring = []
        for ring in polygon:
            crossings = 0
            for (x0, y0), (x1, y1) in pairwise(map(_to_fractions, ring)):
                is_collinear = (x - x0) * (y1 - y0) == (y - y0) * (x1 - x0)
                if (
                    is_collinear
                    and (x - x0) * (x - x1) <= 0
                    and (y - y0) * (y - y1) <= 0
                ):
                    return True
                if (x0 > x) != (x1 > x) and y < y0 + (x - x0) * (y1 - y0) / (x1 - x0):
                    crossings += 1
            inside_ring.append(crossings % 2)
        if inside_ring[0] and not any(inside_ring[1:]):
            return True
    return False


def distance_to_shape(shape: Shape, point: Point, distance_fn=geodesic) -> float:
    """Return the minimum distance to a shape, using golden-section search along each nearby edge."""
    if contains_point(shape, point):
        return 0.0
    edges = [edge for polygon in shape for ring in polygon for edge in pairwise(ring)]
    start_distances = [distance_fn(point, a) for a, _ in edges]
    min_distance = min(start_distances)
    for (a, b), start_distance in zip(edges, start_distances):
        if start_distance - 2 * distance_fn(a, b) < min_distance:
            min_distance = min(
                min_distance,
                _minimize_along_edge(
                    a, b, lambda edge_point: distance_fn(point, edge_point)
                ),
            )
    return min_distance


def nearest(shape: Shape, points: list[Point], distance_fn=geodesic) -> int:
    """Return the index of the point nearest to a shape."""
    vertices = [vertex for polygon in shape for ring in polygon for vertex in ring]
    diameter_bound = 2 * max(distance_fn(vertices[0], vertex) for vertex in vertices)
    approx_distances = [distance_fn(vertices[0], point) for point in points]
    candidates = [
        i
        for i, distance in enumerate(approx_distances)
        if distance <= min(approx_distances) + diameter_bound
    ]
    return min(
        candidates, key=lambda i: distance_to_shape(shape, points[i], distance_fn)
    )


def centroid(shape: Shape) -> Point | None:
    """Compute the centroid in exact arithmetic, or return None if the shape has zero area."""
    area = x_moment = y_moment = Fraction(0)
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            edges = [
                (a, b, a[0] * b[1] - b[0] * a[1])
                for a, b in pairwise(map(_to_fractions, ring))
            ]
            signed_area = sum(cross for _, _, cross in edges)
            sign = ((signed_area > 0) - (signed_area < 0)) * (-1 if ring_index else 1)
            area += sign * signed_area
            x_moment += sign * sum((a[0] + b[0]) * cross for a, b, cross in edges)
            y_moment += sign * sum((a[1] + b[1]) * cross for a, b, cross in edges)
    return (float(x_moment / area / 3), float(y_moment / area / 3)) if area else None


def raster_coverage_fraction(
    rings: list[list[Point]], points: list[Point], radius: float
) -> float:
    """Rasterise the area inside the rings and return the fraction within ``radius`` of any point."""
    vertices = np.vstack(rings)
    bounds = zip(vertices.min(axis=0), vertices.max(axis=0))
    x, y = np.meshgrid(*(np.linspace(low, high, 501)[1::2] for low, high in bounds))
    inside = np.zeros(x.shape, bool)
    for (x0, y0), (x1, y1) in (edge for ring in rings for edge in pairwise(ring)):
        if y0 != y1:
            inside ^= ((y0 > y) != (y1 > y)) & (
                x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            )
    x, y = x[inside], y[inside]
    centre = (x.mean(), y.mean())
    lon_scale, lat_scale = (
        100 * geodesic(centre, np.add(centre, step)) for step in [(0.01, 0), (0, 0.01)]
    )
    squared_distances = (
        ((x - lon) * lon_scale) ** 2 + ((y - lat) * lat_scale) ** 2
        for lon, lat in points
    )
    return (reduce(np.minimum, squared_distances) <= radius**2).mean()


def select_sites_greedily(points: dict, radius: float, max_sites: int) -> list[tuple]:
    """Run greedy maximum coverage, returning (rank, key, lon, lat, gain, uncovered count) per site."""
    coverage = {
        a: {b for b in points if geodesic(points[a], points[b]) <= radius}
        for a in points
    }
    uncovered, selected = set(points), []
    while uncovered and len(selected) < max_sites:
        site = min(points, key=lambda key: (-len(coverage[key] & uncovered), key))
        gain = len(coverage[site] & uncovered)
        uncovered -= coverage[site]
        selected.append((len(selected) + 1, site, *points[site], gain, len(uncovered)))
    return selected


def hops(source, memberships: list[tuple]) -> dict:
    """Return the minimum number of groups from the source to each reachable member, using BFS."""
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        groups = {group for member, group in memberships if member in frontier}
        frontier = {member for member, group in memberships if group in groups} - set(
            distances
        )
    return distances


def make_box_ring(west: float, south: float, east: float, north: float) -> list[Point]:
    """Return the closed ring of a bounding box."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def random_shape(rng: random.Random, lon: float, lat: float, size: float) -> Shape:
    """Generate a concave shape with random winding order, often with a hole or a second polygon."""

    def make_star_ring(x: float, radius: float) -> list[Point]:
        n_vertices = rng.randint(6, 12)
        polar_coords = [
            (radius * rng.uniform(0.5, 1), math.tau * i / n_vertices)
            for i in range(n_vertices)
        ]
        ring = [
            (round(x + r * math.cos(a), 7), round(lat + r * math.sin(a), 7))
            for r, a in polar_coords
        ]
        return (ring + ring[:1] * rng.randint(1, 2))[:: rng.choice([1, -1])]

    main_polygon = [make_star_ring(lon, size), make_star_ring(lon, size / 3)][
        : rng.randint(1, 2)
    ]
    return [main_polygon, [make_star_ring(lon + 2 * size, size / 2)]][
        : rng.randint(1, 2)
    ]


def to_wkt(shape: Shape) -> str:
    """Serialise a shape as a WKT MULTIPOLYGON."""

    def format_list(items) -> str:
        return f"({', '.join(items)})"

    return "MULTIPOLYGON" + format_list(
        format_list(format_list(f"{x} {y}" for x, y in ring) for ring in polygon)
        for polygon in shape
    )


@cache
def _to_fractions(point: Point) -> tuple[Fraction, Fraction]:
    return Fraction(repr(point[0])), Fraction(repr(point[1]))


def _minimize_along_edge(a: Point, b: Point, objective) -> float:
    def evaluate(t: float) -> float:
        return objective((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))

    low, high = 0.0, 1.0
    for _ in range(45):
        step = 0.382 * (high - low)
        low, high = (
            (low, high - step)
            if evaluate(low + step) < evaluate(high - step)
            else (low + step, high)
        )
    return evaluate(low)
