"""Estimate polygon coverage by marking equal-area samples that lie within a radius of any point.

Each polygon is cut at its vertex latitudes into trapezoids that tile it exactly, even with holes
and slivers. The trapezoids are divided into thin east-west strips, with samples spaced along each.
A point covers one contiguous range of samples per strip, so samples need no individual testing.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallygrid.functions.geometry import EDGE_TOLERANCE, RingArrays
from tallygrid.functions.metrics import lon_weight, metres_per_lat_degree

SAMPLES_PER_POLYGON = 4_096
MIN_STRIPS = 48
STRIPS_PER_RADIUS = 8


class Strips(NamedTuple):
    """Strips sorted by ``polygon``. Each extends east from (x, y) with samples ``[first, stop)``."""

    polygon: np.ndarray
    x: np.ndarray
    y: np.ndarray
    width: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def compute_coverage_bitmaps(pairs: pa.RecordBatch, radius_m: float) -> pa.RecordBatch:
    """Compute a ``spots`` bitmap of covered samples for each polygon key.

    ``pairs`` has the key as its first column, plus ``lon``, ``lat`` and ``geom``. A polygon's sample
    positions are the same in every batch. Null points cover no samples, and zero-area polygons are
    omitted.
    """
    keys = pairs.column(0).dictionary_encode()
    polygon_idx = keys.indices.to_numpy()
    _, first_pair_idx = np.unique(polygon_idx, return_index=True)
    max_height = radius_m / metres_per_lat_degree(0.0) / STRIPS_PER_RADIUS
    strips = decompose_into_strips(
        RingArrays(pairs["geom"].take(first_pair_idx)), max_height
    )

    strip_counts = np.bincount(strips.polygon, minlength=len(first_pair_idx))
    pair_idx, strip_offset = _expand_counts(strip_counts[polygon_idx])
    strip_idx = (np.cumsum(strip_counts) - strip_counts)[polygon_idx][
        pair_idx
    ] + strip_offset
    lon, lat = (pairs[axis].to_numpy(zero_copy_only=False) for axis in ("lon", "lat"))
    radius_deg = radius_m / metres_per_lat_degree(lat)
    half_chord_sq = (
        radius_deg[pair_idx] ** 2 - (lat[pair_idx] - strips.y[strip_idx]) ** 2
    )
    pair_idx, strip_idx, half_chord_sq = (
        values[half_chord_sq > 0] for values in (pair_idx, strip_idx, half_chord_sq)
    )
    half_chord = (
        np.sqrt(half_chord_sq) / lon_weight((abs(lat) - radius_deg).clip(0))[pair_idx]
    )

    def to_sample_index(endpoint_lon: np.ndarray) -> np.ndarray:
        # A golden-ratio offset staggers the samples of adjacent strips.
        fraction = (
            (endpoint_lon - strips.x[strip_idx]) / strips.width[strip_idx]
        ).clip(0, 1)
        offset = (
            fraction * (strips.stop - strips.first)[strip_idx]
            + (strips.first * 0.618034 % 1)[strip_idx]
        )
        return (strips.polygon * SAMPLES_PER_POLYGON + strips.first)[
            strip_idx
        ] + offset.astype(int)

    intervals = to_sample_index(lon[pair_idx] - half_chord), to_sample_index(
        lon[pair_idx] + half_chord
    )
    bitmaps = np.packbits(
        _interval_union_mask(*intervals, len(strip_counts) * SAMPLES_PER_POLYGON)
    ).reshape(-1, SAMPLES_PER_POLYGON // 8)
    bitmap_column = pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())
    columns = {pairs.schema.names[0]: keys.dictionary, "spots": bitmap_column}
    return pa.record_batch(columns).filter(strip_counts > 0)


def decompose_into_strips(rings: RingArrays, max_height: float) -> Strips:
    """Split polygons into strips, each at most ``max_height`` degrees tall and a small area share."""
    row, bottom, top, west_edge, east_edge = _decompose_into_trapezoids(rings)
    mid_lat = (bottom + top) / 2
    area = (
        _interpolate_edge_lon(rings, east_edge, mid_lat)
        - _interpolate_edge_lon(rings, west_edge, mid_lat)
    ) * (top - bottom)
    strips_by_area = MIN_STRIPS * area / np.bincount(row, area)[row]
    strip_counts = np.ceil(
        np.maximum(strips_by_area, (top - bottom) / max_height)
    ).astype(int)

    trapezoid_idx, strip_offset = _expand_counts(strip_counts)
    row = row[trapezoid_idx]
    height = ((top - bottom) / strip_counts)[trapezoid_idx]
    y = bottom[trapezoid_idx] + (strip_offset + 0.5) * height
    x = _interpolate_edge_lon(rings, west_edge[trapezoid_idx], y)
    width = np.maximum(
        _interpolate_edge_lon(rings, east_edge[trapezoid_idx], y) - x, EDGE_TOLERANCE
    )

    # Use fixed-point shares so the cumulative sum does not depend on the rest of the batch.
    strip_area = width * height * np.cos(np.radians(y))
    share = (strip_area / np.bincount(row, strip_area)[row] * 2**40).astype(int)
    prefix_sum = np.cumsum(share) - share
    prefix_sum -= prefix_sum[np.searchsorted(row, row)]
    first, stop = (
        np.rint(n * (SAMPLES_PER_POLYGON / 2**40)).astype(int)
        for n in (prefix_sum, prefix_sum + share)
    )
    return Strips(np.flatnonzero(rings.present)[row], x, y, width, first, stop)


def _interval_union_mask(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size ``length`` that is true inside any ``[start, stop)`` interval."""
    endpoints = np.concatenate([[0], starts, stops])
    order = np.argsort(endpoints, kind="stable")
    overlap_count = np.cumsum(
        np.repeat([0, 1, -1], [1, len(starts), len(stops)])[order]
    )
    return np.repeat(overlap_count > 0, np.diff(endpoints[order], append=length))


def _decompose_into_trapezoids(rings: RingArrays) -> tuple[np.ndarray, ...]:
    """Return each trapezoid's row, bottom and top latitudes, and west and east edge indices."""
    part = np.repeat(rings.part, rings.end + 1 - rings.start)
    order = np.lexsort((rings.y, part))
    is_new_lat = (np.diff(part[order], prepend=-1) != 0) | (
        np.diff(rings.y[order], prepend=0) != 0
    )
    latitudes = rings.y[order][is_new_lat]
    lat_rank = np.empty_like(order)
    lat_rank[order] = np.cumsum(is_new_lat) - 1

    # Band b lies between latitudes b and b + 1. Sorted west to east, its edges form pairs.
    non_horizontal = np.flatnonzero(rings.dy)
    source_idx, band_offset = _expand_counts(
        abs(lat_rank[non_horizontal + 1] - lat_rank[non_horizontal])
    )
    edge = non_horizontal[source_idx]
    band = np.minimum(lat_rank[edge], lat_rank[edge + 1]) + band_offset
    lon = _interpolate_edge_lon(
        rings, edge, (latitudes[band] + latitudes[band + 1]) / 2
    )
    edge_pairs = np.lexsort((lon, band)).reshape(-1, 2)
    west, east = edge_pairs[
        lon[edge_pairs[:, 1]] - lon[edge_pairs[:, 0]] > EDGE_TOLERANCE
    ].T
    row = rings.row[rings.ring_of(edge[west])]
    return row, latitudes[band[west]], latitudes[band[west] + 1], edge[west], edge[east]


def _interpolate_edge_lon(
    rings: RingArrays, edge: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    return rings.x[edge] + rings.dx[edge] * (lat - rings.y[edge]) / rings.dy[edge]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based offset within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )
