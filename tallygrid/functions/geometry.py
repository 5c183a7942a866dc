"""Exact polygon predicates and measurements for refining spatial join candidates.

A *geometry* is an array of parts, each an array of closed rings with the shell (exterior ring)
first. A ring is a flat array of interleaved longitudes and latitudes. Edges are straight lines in
lon/lat space, and rings may use either winding order.
"""

import numpy as np
import pyarrow as pa

from tallygrid.functions.kernels import arrow_kernel, build_nullable_struct
from tallygrid.functions.metrics import geodesic_distance_metres, lon_weight

GEOMETRY_TYPE = "array<array<array<double>>>"

# A point within this many degrees (0.1 micrometres) of an edge counts as on it. Decimal coordinates
# exactly on a slanted edge stay within this tolerance as doubles, but rarely at zero distance.
EDGE_TOLERANCE = 1e-12


def is_valid_coordinate(lon: str, lat: str) -> str:
    """Build a SQL predicate that checks coordinates are in range. NaN is invalid."""
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90)"


class RingArrays:
    """The non-null geometries of a batch, flattened into NumPy arrays.

    Attributes:
        present: Mask of batch rows with a non-null geometry. Row indices below count only these.
        x, y: Coordinates of all vertices.
        dx, dy: Edge vector from each vertex to the next; zero at the last vertex of a ring.
        start, end: Indices of the first and last vertex of each ring.
        part, row, is_shell: Part index, row index and shell flag of each ring.
        row_start: Index of the first vertex of each row.
    """

    def __init__(self, geom: pa.ListArray) -> None:
        self.present = geom.is_valid().to_numpy(zero_copy_only=False)
        array, offsets = geom.drop_null(), []
        for _ in range(3):
            offsets.append(array.offsets.to_numpy() - array.offsets[0].as_py())
            array = array.flatten()
        part_offsets, ring_offsets, coord_offsets = offsets
        self.x, self.y = np.ascontiguousarray(array.to_numpy().reshape(-1, 2).T)
        self.start = coord_offsets[:-1] // 2
        self.end = coord_offsets[1:] // 2 - 1
        self.dx, self.dy = np.diff(self.x, append=0), np.diff(self.y, append=0)
        self.dx[self.end] = self.dy[self.end] = 0
        self.part = np.repeat(np.arange(len(ring_offsets) - 1), np.diff(ring_offsets))
        self.row = np.repeat(np.arange(len(part_offsets) - 1), np.diff(part_offsets))[
            self.part
        ]
        self.is_shell = np.diff(self.part, prepend=-1) > 0
        self.row_start = self.start[ring_offsets[part_offsets[:-1]]]

    def values(self, column: pa.Array) -> np.ndarray:
        """Return another column of the batch, filtered to rows with a non-null geometry."""
        return column.to_numpy(zero_copy_only=False)[self.present]

    def per_vertex(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for all of its vertices."""
        return np.repeat(row_values, np.diff(self.row_start, append=len(self.x)))

    def ring_of(self, vertex_indices: np.ndarray) -> np.ndarray:
        """Return the ring index of each given vertex."""
        return np.searchsorted(self.end, vertex_indices)


@arrow_kernel("boolean")
def holds(geom: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Point-in-polygon test: true on any ring, or inside a shell and outside that part's holes."""
    rings = RingArrays(geom)
    lon, lat = rings.values(lon), rings.values(lat)
    x = rings.x - rings.per_vertex(lon)
    y = rings.y - rings.per_vertex(lat)
    contains = np.zeros(len(geom), bool)
    contains[rings.present] = _contains_origin(rings, x, y)
    return pa.array(contains)


def _contains_origin(rings: RingArrays, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Test containment by eastward ray casting, with vertices relative to each row's query point."""
    spans_x_axis = y[:-1] * y[1:] <= 0
    spans_x_axis[rings.end[:-1]] = False
    i = np.flatnonzero(spans_x_axis)
    ring = rings.ring_of(i)
    cross_product = x[i] * y[i + 1] - x[i + 1] * y[i]
    edge_length = abs(rings.dx[i]) + abs(rings.dy[i])
    on_edge = (x[i] * x[i + 1] <= 0) & (
        abs(cross_product) <= EDGE_TOLERANCE * edge_length
    )
    crosses_ray = ((y[i] > 0) != (y[i + 1] > 0)) & (
        (cross_product > 0) == (y[i + 1] > 0)
    )
    inside_ring = np.bincount(ring[crosses_ray], minlength=len(rings.start)) % 2 == 1
    violations = np.bincount(rings.part, inside_ring != rings.is_shell)

    contains = np.zeros(len(rings.row_start), bool)
    contains[rings.row[ring[on_edge]]] = contains[
        rings.row[rings.is_shell][violations == 0]
    ] = True
    return contains


@arrow_kernel("boolean")
def meets_box(geom: pa.Array, *box: pa.Array) -> pa.Array:
    """Test whether a polygon intersects a bounding box, given as west, south, east and north.

    If no edge intersects the box, it is entirely inside or entirely outside the polygon, so
    testing one corner is enough.
    """
    rings = RingArrays(geom)
    west, south, east, north = (rings.per_vertex(rings.values(bound)) for bound in box)
    x = rings.x + (rings.dx - west - east) / 2
    y = rings.y + (rings.dy - south - north) / 2
    half_x = (east - west) / 2 + EDGE_TOLERANCE
    half_y = (north - south) / 2 + EDGE_TOLERANCE
    # Separating axis test: an edge and the box are disjoint if separated on x, y or the edge normal.
    touches = (abs(x) <= half_x + abs(rings.dx) / 2) & (
        abs(y) <= half_y + abs(rings.dy) / 2
    )
    touches &= abs(x * rings.dy - y * rings.dx) <= half_x * abs(
        rings.dy
    ) + half_y * abs(rings.dx)
    contains_corner = _contains_origin(rings, rings.x - west, rings.y - south)
    intersects = np.zeros(len(geom), bool)
    intersects[rings.present] = (
        np.logical_or.reduceat(touches, rings.row_start) | contains_corner
    )
    return pa.array(intersects)


@arrow_kernel("double")
def path_metres(paths: pa.Array) -> pa.Array:
    """Compute the geodesic length in metres of each polyline of ``lon`` and ``lat`` structs."""
    points = paths.flatten()
    lon = points.field("lon").to_numpy()
    lat = points.field("lat").to_numpy()
    row = np.repeat(np.arange(len(paths)), np.diff(paths.offsets.to_numpy()))
    i = np.flatnonzero(row[:-1] == row[1:])
    segment_lengths = geodesic_distance_metres(lon[i], lat[i], lon[i + 1], lat[i + 1])
    return pa.array(np.bincount(row[i], segment_lengths, len(paths)), pa.float64())


@arrow_kernel("degrees double, metres double")
def distance_to(geom: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Compute the point-to-polygon distance in degrees and metres; 0 if the point is inside."""
    rings = RingArrays(geom)
    lon, lat = rings.values(lon), rings.values(lat)
    x = rings.x - rings.per_vertex(lon)
    y = rings.y - rings.per_vertex(lat)
    outside = ~_contains_origin(rings, x, y)
    _, planar_dist_sq = _nearest_on_edges(x, y, rings.dx, rings.dy)

    # Use a local planar projection to prune edges that cannot be nearest by geodesic distance.
    weight = rings.per_vertex(lon_weight(lat))
    fraction, scaled_dist_sq = _nearest_on_edges(
        x * weight, y, rings.dx * weight, rings.dy
    )
    min_dist_sq = np.minimum.reduceat(scaled_dist_sq, rings.row_start)
    lat_margin = 2 * np.sqrt(min_dist_sq)
    distortion = lon_weight((abs(lat) - lat_margin).clip(0)) / lon_weight(
        (abs(lat) + lat_margin).clip(0, 90)
    )
    i = np.flatnonzero(
        scaled_dist_sq <= rings.per_vertex(min_dist_sq * (1.001 * distortion) ** 2)
    )
    row = rings.row[rings.ring_of(i)]

    metres = np.full(len(lon), np.inf)
    edges = rings.x[i], rings.y[i], rings.dx[i], rings.dy[i]
    np.minimum.at(
        metres,
        row,
        _geodesic_distance_to_edges(lon[row], lat[row], *edges, fraction[i]),
    )
    degrees = np.sqrt(np.minimum.reduceat(planar_dist_sq, rings.row_start))
    return build_nullable_struct(
        rings.present, degrees=degrees * outside, metres=metres * outside
    )


def _nearest_on_edges(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction (0 to 1) along each edge nearest the origin, and the squared distance."""
    fraction = (-(x * dx + y * dy) / (dx * dx + dy * dy + np.finfo(float).tiny)).clip(
        0, 1
    )
    return fraction, (x + fraction * dx) ** 2 + (y + fraction * dy) ** 2


def _geodesic_distance_to_edges(
    lon, lat, x, y, dx, dy, initial_fraction: np.ndarray
) -> np.ndarray:
    """Compute the distance in metres from a point to each edge.

    The planar estimate of the nearest point on the edge is refined using the true bearing from
    that estimate to the query point.
    """
    edge_lon = x + initial_fraction * dx
    edge_lat = y + initial_fraction * dy
    delta_lon = np.radians(lon - edge_lon)
    cos_lat = np.cos(np.radians(lat))
    projected_lon = edge_lon + np.degrees(np.sin(delta_lon)) * cos_lat / np.cos(
        np.radians(edge_lat)
    )
    projected_lat = lat + np.degrees(1 - np.cos(delta_lon)) * cos_lat * np.sin(
        np.radians(edge_lat)
    )
    weight = lon_weight(edge_lat)
    fraction, _ = _nearest_on_edges(
        (x - projected_lon) * weight, y - projected_lat, dx * weight, dy
    )
    return geodesic_distance_metres(lon, lat, x + fraction * dx, y + fraction * dy)


@arrow_kernel("lon double, lat double")
def centre_of_area(geom: pa.Array) -> pa.Array:
    """Compute the planar centroid, subtracting holes from shells; null if the area is zero.

    Each ring is summed as a triangle fan around its own first vertex, which avoids precision loss
    for small rings far from the origin.
    """
    rings = RingArrays(geom)
    ring_start = np.repeat(rings.start, rings.end + 1 - rings.start)
    x = rings.x - rings.x[ring_start]
    y = rings.y - rings.y[ring_start]
    triangle_areas = (x * rings.dy - y * rings.dx) / 2
    sign = np.sign(np.add.reduceat(triangle_areas, rings.start)) * np.where(
        rings.is_shell, 1, -1
    )
    triangle_areas *= np.repeat(sign, rings.end + 1 - rings.start)

    area = np.add.reduceat(triangle_areas, rings.row_start)
    perimeter = np.add.reduceat(abs(rings.dx) + abs(rings.dy), rings.row_start)
    has_area = abs(area) > EDGE_TOLERANCE * perimeter

    def weighted_mean(
        coords: np.ndarray, relative_coords: np.ndarray, deltas: np.ndarray
    ) -> np.ndarray:
        origin = coords[rings.row_start]
        centroids = (
            coords[ring_start]
            - rings.per_vertex(origin)
            + (2 * relative_coords + deltas) / 3
        )
        moment = np.add.reduceat(triangle_areas * centroids, rings.row_start)
        return origin[has_area] + moment[has_area] / area[has_area]

    valid_mask = rings.present.copy()
    valid_mask[rings.present] = has_area
    return build_nullable_struct(
        valid_mask,
        lon=weighted_mean(rings.x, x, rings.dx),
        lat=weighted_mean(rings.y, y, rings.dy),
    )
