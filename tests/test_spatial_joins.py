"""Compare the distributed spatial joins with brute-force results, using both join strategies."""

import math
import random

import pytest

from tallygrid.functions.metrics import DEGREES, METRES
from tallygrid.operators import nearest
from tallygrid.operators.area import compute_covered_share
from tallygrid.operators.frames import unpack
from tallygrid.operators.grid import (
    partition_by_location,
    index_layer_by_grid,
    read_area,
)
from tallygrid.operators.layers import make_points, make_polygons
from tallygrid.operators.nearest import nearest_points
from tallygrid.operators.siting import select_max_coverage_sites
from tallygrid.operators.spatial import (
    filter_by_bbox,
    points_in_polygons,
    points_near_points,
    points_near_polygons,
)
from tests import brute_force
from tests.brute_force import make_box_ring, geodesic, random_shape, to_wkt
from tests.support import assert_rows, create_df, physical_plan, rows


def make_polygon_df(spark, shapes):
    wkt_rows = [(key, to_wkt(shape)) for key, shape in enumerate(shapes)]
    return make_polygons(
        create_df(spark, "key int, geom_wkt string", [*wkt_rows, (-1, None), (-2, "?")])
    )


def make_point_df(spark, points):
    point_rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_df(
        spark, "id int, lon double, lat double", [*point_rows, (-1, None, None)]
    )


def random_points(rng, lon, lat, stddev, count):
    return [
        (round(rng.gauss(lon, stddev), 6), round(rng.gauss(lat, stddev), 6))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def town():
    """Return shapes 20 m to 1,000 km wide and points, some on vertices and one duplicated."""
    rng = random.Random(4)
    sizes = [0.0001, 0.001, 0.003, 0.003, 0.01, 0.01, 0.02, 0.3, 6.0]
    centres = random_points(rng, 145, -37.8, 0.01, len(sizes))
    shapes = [random_shape(rng, *centre, size) for centre, size in zip(centres, sizes)]
    points = random_points(rng, 145, -37.8, 0.012, 70) + [
        shape[0][0][1] for shape in shapes
    ]
    return shapes, points + points[:1]


@pytest.mark.parametrize("cell_sizes", [(1 / 64, 1 / 4, 4.0), (0.3,)])
def test_points_in_polygons(spark, town, either_join, cell_sizes):
    shapes, points = town
    result_df = points_in_polygons(
        make_point_df(spark, points), make_polygon_df(spark, shapes), cell_sizes
    )
    expected = [
        (key, point_id)
        for key, shape in enumerate(shapes)
        for point_id, point in enumerate(points)
        if brute_force.contains_point(shape, point)
    ]
    assert_rows(result_df.select("key", "id"), expected)


def test_points_near_polygons(spark, town, either_join):
    shapes, points = town[0][:-2], town[1]
    result_df = points_near_polygons(
        make_point_df(spark, points), make_polygon_df(spark, shapes), 400
    )
    expected = [
        (key, point_id, distance_m)
        for key, shape in enumerate(shapes)
        for point_id, point in enumerate(points)
        if (distance_m := brute_force.distance_to_shape(shape, point)) <= 400
    ]
    assert_rows(result_df.select("key", "id", "distance"), expected, tolerance=1e-4)


@pytest.mark.parametrize(("lon", "lat"), [(0.0, 0.0), (145.0, -37.8), (-20.0, 84.0)])
def test_points_near_points_at_any_latitude(spark, lon, lat):
    points = random_points(random.Random(5), lon, lat, 0.006, 80)
    points_df = make_point_df(spark, points)
    result_df = points_near_points(
        points_df.withColumnRenamed("id", "origin"), points_df, 400
    )
    expected = [
        (i, j, distance_m)
        for i, p in enumerate(points)
        for j, q in enumerate(points)
        if (distance_m := geodesic(p, q)) <= 400
    ]
    assert_rows(result_df.select("origin", "id", "distance"), expected, tolerance=1e-5)


@pytest.mark.parametrize(
    ("metric", "between"), [(DEGREES, math.dist), (METRES, geodesic)]
)
def test_nearest_points_at_any_distance(spark, either_join, metric, between):
    rng = random.Random(6)
    points = random_points(rng, 145, -57, 0.01, 40) + random_points(
        rng, 146, -57.5, 0.5, 20
    )
    centres = [
        c
        for stddev in (0.02, 0.5, 6.0)
        for c in random_points(rng, 145, -57, stddev, 4)
    ]
    shapes = [
        random_shape(rng, *centre, rng.choice([0.001, 0.02])) for centre in centres
    ]
    layers = make_point_df(spark, points), make_polygon_df(spark, shapes)
    result_df = nearest_points(*layers, "key", "id", metric)
    expected = [brute_force.nearest(shape, points, between) for shape in shapes]
    assert_rows(result_df.select("key", "id"), enumerate(expected))


@pytest.mark.parametrize("metric", [DEGREES, METRES])
def test_nearest_points_avoids_cross_join_on_dense_cluster(spark, metric, monkeypatch):
    rng = random.Random(12)
    points = random_points(rng, 145, -37.8, 0.00003, 3_000) + [(146.0, -37.0)]
    shapes = [
        random_shape(rng, *centre, 0.002)
        for centre in random_points(rng, 145, -37.8, 0.03, 12)
    ]
    points_df = make_point_df(spark, points)
    polygons_df = make_polygon_df(spark, shapes)
    all_pairs_df = points_near_polygons(
        points_df, polygons_df, 1 if metric is DEGREES else 50_000, metric
    )
    expected = rows(all_pairs_df.groupBy("key").min("distance"))

    candidate_dfs = []
    monkeypatch.setattr(
        nearest, "unpack", lambda df, c: candidate_dfs.append(df) or unpack(df, c)
    )
    result_df = nearest_points(points_df, polygons_df, "key", "id", metric)
    assert_rows(
        result_df.select("key", metric.value), expected, tolerance=metric.resolution
    )
    assert (
        sum(pairs_df.count() for pairs_df in candidate_dfs)
        < len(points) * len(shapes) / 10
    )


def test_nearest_point_can_differ_between_degrees_and_metres(spark):
    polygons_df = make_polygon_df(
        spark, [[[make_box_ring(144.99, -37.81, 145.0, -37.8)]]]
    )
    north = (144.995, -37.799)
    east = (145.0012, -37.805)
    points_df = make_point_df(spark, [north, east])
    for metric, expected in [(DEGREES, (0, 111.0)), (METRES, (1, 105.7))]:
        result_df = nearest_points(points_df, polygons_df, "key", "id", metric)
        assert_rows(result_df.select("id", "metres"), [expected], tolerance=0.1)


def test_equidistant_points_tie_despite_floating_point_error(spark):
    polygons_df = make_polygon_df(
        spark, [[[make_box_ring(144.991, -37.81, 145.003, -37.8)]]]
    )
    west = (144.9903, -37.805)
    east = (145.0037, -37.805)
    for points in ([west, east], [east, west]):
        result_df = nearest_points(
            make_point_df(spark, points), polygons_df, "key", "id", DEGREES
        )
        assert rows(result_df.select("id")) == [(0,)]


def test_ties_between_mirrored_points_resolve_to_smallest_id(spark):
    rng = random.Random(5)
    offsets = [(661, 3807), *(rng.sample(range(1, 5000), 2) for _ in range(1999))]
    shapes, points = [], []
    for n, offset in enumerate(offsets):
        east, north = 145.85 + n % 50 / 10, -38.25 + n // 50 / 10
        shapes.append(
            [
                [
                    make_box_ring(
                        *(
                            round(v, 6)
                            for v in (east - 0.002, north - 0.002, east, north)
                        )
                    )
                ]
            ]
        )
        for x, y in (offset, offset[::-1]):
            points.append((round(east + x / 1e6, 6), round(north + y / 1e6, 6)))
    layers = make_point_df(spark, points), make_polygon_df(spark, shapes)
    actual = sorted(rows(nearest_points(*layers, "key", "id", DEGREES)))
    assert [row[:2] for row in actual] == [(n, 2 * n) for n in range(len(shapes))]
    assert actual[0][2] == pytest.approx(426.52, abs=0.01)


def test_filter_by_bbox_keeps_intersecting_polygons(spark):
    shapes = {
        "around it": [[make_box_ring(0, 0, 9, 9)]],
        "inside it": [[make_box_ring(4.2, 4.2, 4.4, 4.4)]],
        "across it": [[make_box_ring(0, 4.2, 9, 4.4)]],
        "at its corner": [[[(4, 6), (6, 4), (6, 6), (4, 6)]]],
        "with one piece": [[make_box_ring(0, 0, 1, 1)], [make_box_ring(5, 0, 6, 9)]],
        "not with a hole around it": [
            [make_box_ring(0, 0, 9, 9), make_box_ring(3, 3, 6, 6)]
        ],
        "not by extent alone": [[[(4.1, 6), (6, 4.1), (6, 6), (4.1, 6)]]],
    }
    result_df = filter_by_bbox(make_polygon_df(spark, shapes.values()), (4, 4, 5, 5))
    assert_rows(result_df.select("key"), zip(range(5)))


def test_small_bbox_spans_few_files_when_partitioned_by_location(spark, folder):
    points_df = make_point_df(
        spark, random_points(random.Random(6), 145, -37.8, 0.2, 2_000)
    )
    stored_df = folder.write("points", partition_by_location(points_df)).select(
        "*", "_metadata.file_name"
    )
    filtered_df = filter_by_bbox(stored_df, (145.05, -37.7, 145.1, -37.65))
    assert stored_df.count() == points_df.count()
    assert "GreaterThanOrEqual(lon,145.05)" in physical_plan(filtered_df)
    assert (
        1
        <= 4 * len(set(rows(filtered_df[["file_name"]])))
        <= len(set(rows(stored_df[["file_name"]])))
    )


def test_make_polygons_distinguishes_empty_from_malformed_wkt(spark):
    missing = [None, " ", "EMPTY", "polygon empty", " MULTIPOLYGON ZM  EMPTY "]
    malformed = ["not empty", "POLYGN EMPTY", "POLYGON X EMPTY"]
    polygons_df = make_polygons(
        create_df(spark, "geom_wkt string", zip(missing + malformed))
    )
    assert (
        rows(polygons_df.select("status")) == [("missing",)] * 5 + [("unreadable",)] * 3
    )


def test_covered_share_of_holed_thin_and_large_shapes(spark, either_join):
    rng = random.Random(7)
    points = random_points(rng, 145, -37.8, 0.01, 12)
    shapes = [
        *(random_shape(rng, x + 0.004, y, 0.002) for x, y in points[:4]),
        random_shape(rng, 145, -37.8, 0.03),
        [[make_box_ring(144.98, -37.8001, 145.02, -37.8)]],
        [[make_box_ring(145.0, -37.82, 145.0001, -37.78)]],
    ]
    distant = [[make_box_ring(150, -37, 150.01, -36.99)]]
    zero_area = [[make_box_ring(145, -37.8, 145.01, -37.8)]]
    polygons_df = make_polygon_df(spark, [*shapes, distant, zero_area])
    actual = dict(
        rows(
            compute_covered_share(
                make_point_df(spark, points * 2), polygons_df, "key", 400
            )
        )
    )
    assert actual.pop(len(shapes)) == 0
    expected = [
        brute_force.raster_coverage_fraction(sum(shape, []), points, 400)
        for shape in shapes
    ]
    assert actual == pytest.approx(dict(enumerate(expected)), abs=0.02)


def test_site_selection_matches_greedy_reference(spark, either_join):
    points = random_points(random.Random(8), 145, -37.8, 0.008, 90)
    points += points[:3] * 4
    expected = brute_force.select_sites_greedily(dict(enumerate(points)), 400, 6)
    assert_rows(
        select_max_coverage_sites(make_point_df(spark, points), "id", 400, sites=6),
        expected,
    )


def test_site_selection_stops_at_full_coverage(spark):
    points_df = make_point_df(spark, [(145.0, -37.8), (145.001, -37.8), (146.0, -37.8)])
    sites_df = select_max_coverage_sites(points_df, "id", 400, sites=10)
    assert rows(sites_df.select("id", "newly_covered", "still_uncovered")) == [
        (0, 2, 1),
        (2, 1, 0),
    ]
    assert select_max_coverage_sites(
        points_df.filter("id < 0"), "id", 400, sites=10
    ).isEmpty()


def test_read_area_pushes_down_grid_cell_filter(spark, folder):
    shapes = [
        [[make_box_ring(-0.5, -0.5, 1.0, 0.5)]],
        [[make_box_ring(10, 10, 10.5, 10.5)]],
    ]
    stored_df = folder.write(
        "layer", index_layer_by_grid(make_polygon_df(spark, shapes), 1.0)
    )
    expected_cells = [(x, y, 0) for x in (-1, 0, 1) for y in (-1, 0)] + [(10, 10, 1)]
    assert_rows(stored_df.select("cell_x", "cell_y", "key"), expected_cells)
    area_df = read_area(stored_df, 1.0, (9.5, 9.5, 12.0, 12.0))
    assert rows(area_df.select("key")) == [(1,)]
    assert "GreaterThanOrEqual(cell_x,9)" in physical_plan(area_df)


def test_make_points_nulls_out_of_range_coordinates_and_keeps_rows(spark):
    coords_df = create_df(
        spark, "x double, y double", [(180.0, -90.0), (0.0, 91.0), (math.nan, 0.0)]
    )
    points_df = make_points(coords_df, "x", "y").select("lon", "lat", "srid")
    assert rows(points_df) == [(180, -90, 7844), (None, None, None), (None, None, None)]
    with pytest.raises(ValueError, match="3857"):
        make_points(coords_df, "x", "y", srid=3857)
