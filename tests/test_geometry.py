"""Test the Arrow kernels and geodesic distance against exact and iterative reference methods."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.functions import geometry
from tallygrid.functions.metrics import METRES, geodesic_distance_metres
from tallygrid.functions.spots import SAMPLES_PER_POLYGON, compute_coverage_bitmaps
from tallygrid.functions.wkt import parse_boundary
from tests import brute_force
from tests.brute_force import make_box_ring, random_shape, to_wkt
from tests.support import create_df

lattice_points = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
    lambda p: (round(145 + p[0] / 1000, 3), round(-37.8 + p[1] / 1000, 3))
)
lattice_rings = st.lists(lattice_points, min_size=3, max_size=7).map(
    lambda ring: ring + ring[:1]
)
lattice_shapes = st.lists(
    st.lists(lattice_rings, min_size=1, max_size=3), min_size=1, max_size=2
)


def parse(*wkt_strings: str | None) -> pa.StructArray:
    return parse_boundary.__wrapped__(pa.array(wkt_strings, pa.string()))


def run(kernel, shapes, points=()) -> list:
    """Call a kernel on a sliced batch whose first row has a null geometry."""
    wkt_strings = [to_wkt([[make_box_ring(0, 0, 1, 1)]]), None, *map(to_wkt, shapes)]
    columns = [pa.array([0.0, 0.0, *coords]) for coords in zip(*points)]
    result = kernel.__wrapped__(
        *(column[1:] for column in [parse(*wkt_strings).flatten()[0], *columns])
    )
    assert not result[0].as_py()
    return result[1:].to_pylist()


def test_parse_boundary_preserves_polygons_rings_and_vertices():
    text = " MultiPolygon (((0 0,4 0,\n4 4,0 0) , (2 1,3 1,3 2,2 1)),( (5 5,6 5,6e0 +6.,5 5) ) )"
    assert parse(text)[0].as_py() == {
        "geom": [
            [[0, 0, 4, 0, 4, 4, 0, 0], [2, 1, 3, 1, 3, 2, 2, 1]],
            [[5, 5, 6, 5, 6, 6, 5, 5]],
        ],
        "min_lon": 0,
        "min_lat": 0,
        "max_lon": 6,
        "max_lat": 6,
    }


# Synthetic, deliberately invalid boundary WKT.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "POLYGON EMPTY",
        "POLYGON((0 0,1 0,1 1,0 1))",
        "POLYGON((0 0,1 0,0 0))",
        "POLYGON((0 0,1 0,1 1,0 0)",
        "POLYGON((0 0,1 0,1 1,0 0)) x",
        "POLYGON((0 0,1 0,1 91,0 0))",
        "POLYGON((0 0,1 0,1e999 1,0 0))",
        "POLYGON((0 0,1 0,nan 1,0 0))",
        "POLYGON((0 0,1 0,1,1 0 0))",
        "POLYGON((0 0,1 0,1 1,0 0),(0 0,1 0,1 1,0 1))",
        "MULTIPOLYGON((0 0,1 0,1 1,0 0))",
        "LINESTRING(0 0,1 0,1 1,0 0)",
    ],
)
def test_invalid_boundaries_parse_to_null_without_affecting_other_rows(text):
    valid_wkt = "POLYGON((0 0,1 0,1 1,0 0))"
    assert parse(text).to_pylist() == [None]
    assert parse(valid_wkt, text, valid_wkt).is_valid().to_pylist() == [
        True,
        False,
        True,
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.tuples(lattice_shapes, lattice_points), min_size=1, max_size=5))
def test_containment_is_exact_on_edges_vertices_and_self_intersecting_rings(pairs):
    shapes, points = zip(*pairs)
    assert run(geometry.holds, shapes, points) == [
        brute_force.contains_point(*pair) for pair in pairs
    ]


def make_radial_lines(metres: float) -> list[tuple[float, float, float, float]]:
    """Return lines of roughly the given length, every 15 degrees of bearing, at three latitudes."""
    length_deg = metres / 111_700
    offsets = [
        (length_deg * math.sin(a), length_deg * math.cos(a))
        for a in map(math.radians, range(0, 360, 15))
    ]
    return [
        (145.0, lat, 145 + east / math.cos(math.radians(lat)), lat + north)
        for lat in (0.0, -37.8, 70.0)
        for east, north in offsets
    ]


def geodesic_distances(lines) -> list[float]:
    return [brute_force.geodesic(line[:2], line[2:]) for line in lines]


@pytest.mark.parametrize(("metres", "error"), [(0, 0), (400, 1e-6), (100e3, 1e-4)])
def test_geodesic_distance_matches_reference_for_short_lines(metres, error):
    lines = make_radial_lines(metres)
    assert geodesic_distance_metres(*np.transpose(lines)) == pytest.approx(
        geodesic_distances(lines), abs=error
    )


def test_geodesic_distance_is_accurate_at_continental_scale():
    lines = np.random.default_rng(0).uniform(-1, 1, (200, 4)) * [30, 60, 30, 30]
    assert geodesic_distance_metres(*lines.T) == pytest.approx(
        geodesic_distances(lines), rel=1e-5
    )
    assert geodesic_distance_metres(*np.array([0, -90, 0, 90])) == pytest.approx(
        20_003_931, rel=1e-2
    )


@pytest.mark.parametrize(
    ("metres", "error"), [(400, 1e-6), (10e3, 1e-4), (100e3, 0.1), (1e6, 100)]
)
def test_sql_distance_is_within_documented_tolerance(spark, metres, error):
    lines_df = create_df(
        spark, "a double, b double, c double, d double", make_radial_lines(metres)
    )
    actual = [
        value
        for (value,) in lines_df.selectExpr(METRES.between(*lines_df.columns)).collect()
    ]
    assert actual == pytest.approx(
        geodesic_distances(make_radial_lines(metres)), abs=error
    )


@pytest.mark.parametrize(
    ("lat", "reach", "error"), [(-37.8, 0.02, 1e-4), (65.0, 0.5, 0.05)]
)
def test_distance_is_measured_to_nearest_point_on_any_edge(lat, reach, error):
    rng = random.Random(1)
    shapes = [random_shape(rng, 145, lat, reach / 2) for _ in range(60)]
    points = [tuple(v + rng.uniform(-reach, reach) for v in (145, lat)) for _ in shapes]
    for actual, shape, point in zip(
        run(geometry.distance_to, shapes, points), shapes, points
    ):
        planar_distance = brute_force.distance_to_shape(shape, point, math.dist)
        assert actual["degrees"] == pytest.approx(planar_distance, abs=1e-10)
        assert actual["metres"] == pytest.approx(
            brute_force.distance_to_shape(shape, point), abs=error
        )


@pytest.mark.parametrize("size", [1e-5, 1e-2, 10.0])
def test_centroids_are_accurate_at_any_size(size):
    rng = random.Random(2)
    shapes = [random_shape(rng, 145, -37.8, size) for _ in range(30)]
    for actual, shape in zip(run(geometry.centre_of_area, shapes), shapes):
        assert tuple(actual.values()) == pytest.approx(
            brute_force.centroid(shape), abs=1e-11
        )


def test_zero_area_shapes_have_no_centroid_or_coverage_bitmap():
    collinear_ring = [(145.1, -37.1), (145.2, -37.3), (145.4, -37.7), (145.1, -37.1)]
    square = make_box_ring(145, -38, 145.1, -37.9)
    shapes = [[[collinear_ring]], [[square, square]], [[[(1.0, 1.0)] * 4]]]
    assert run(geometry.centre_of_area, shapes) == [None, None, None]
    assert spots_within(400, shapes, (145.05, -37.95)) == {}


def spots_within(radius_m: float, shapes, point) -> dict[int, bytes]:
    geom = parse(*map(to_wkt, shapes)).flatten()[0]
    lon, lat = ([value] * len(shapes) for value in point)
    pairs = pa.record_batch(
        {"key": range(len(shapes)), "geom": geom, "lon": lon, "lat": lat}
    )
    return {
        row["key"]: row["spots"]
        for row in compute_coverage_bitmaps(pairs, radius_m).to_pylist()
    }


def test_coverage_bitmap_is_independent_of_batch():
    rng = random.Random(3)
    shapes = [random_shape(rng, 145, -37.8, 0.01) for _ in range(20)]
    batch_bitmaps = spots_within(400, shapes, (145.004, -37.8))
    for key, shape in enumerate(shapes):
        assert spots_within(400, [shape], (145.004, -37.8)) == {0: batch_bitmaps[key]}


def test_thin_spike_does_not_bias_coverage_sampling():
    base_ring = make_box_ring(145, -37.8, 145.001, -37.7998)
    spiked_ring = [*base_ring[:3], (145.0000001, -37.7998), (145, -37.79), base_ring[0]]
    point = (145.0005, -37.8035)
    covered_samples = int.from_bytes(
        spots_within(400, [[[spiked_ring]]], point)[0]
    ).bit_count()
    expected = brute_force.raster_coverage_fraction([base_ring], [point], 400)
    assert 0.2 < expected < 0.8
    assert covered_samples / SAMPLES_PER_POLYGON == pytest.approx(expected, abs=0.02)
    assert spots_within(4000, [[[spiked_ring]]], point)[0] == b"\xff" * (
        SAMPLES_PER_POLYGON // 8
    )
