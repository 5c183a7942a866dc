"""Test transit access metrics on a small synthetic map, and planning queries against brute force."""

from collections import Counter

import pytest

from tallygrid.sources.scratch import checkpoint_df
from tallygrid.transit import access, queries, reports, sql, stops, tables
from tests.brute_force import (
    make_box_ring,
    select_sites_greedily,
    hops,
    raster_coverage_fraction,
    to_wkt,
)
from tests.support import (
    assert_percentiles,
    assert_rows,
    create_df,
    group_by_key,
    rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def village(spark):
    """Build two large adjacent blocks, with one stop on their shared edge and one in a corner."""
    rings = {
        "west": make_box_ring(145, -37.82, 145.02, -37.8),
        "east": make_box_ring(145.02, -37.82, 145.04, -37.8),
    }
    blocks = create_df(
        spark,
        tables.BLOCKS.ddl(),
        [
            (code, "Industrial", None, 4.0, to_wkt([[ring]]))
            for code, ring in rings.items()
        ]
        + [("unmapped", "Industrial", None, 0.0, None)],
    )
    stop_times = [
        ("t1", "edge"),
        ("t1", "corner"),
        ("t2", "corner"),
        ("t3", "corner"),
        ("t4", "corner"),
    ]
    feed = {
        "stops": create_df(
            spark,
            tables.STOPS.ddl(),
            [("edge", "", -37.81, 145.02), ("corner", "", -37.801, 145.001)],
        ),
        "stop_times": create_df(
            spark, "trip_id string, stop_id string", stop_times * 2
        ),
        "trips": create_df(
            spark, "trip_id string, route_id string", [(f"t{n}", n) for n in "1234"]
        ),
        "routes": create_df(
            spark,
            "route_id string, route_short_name string, route_long_name string, route_type int",
            [
                ("1", "A", None, 3),
                ("2", "A", None, 3),
                ("3", "B", None, 3),
                ("4", "C", None, 0),
            ],
        ),
    }
    return blocks, checkpoint_df(
        stops.clip_stops_to_blocks(feed, blocks, [stops.BUS_ROUTE_TYPE])
    )


def test_stops_are_counted_per_route_and_twice_on_shared_edge(village):
    columns = ["mb_code21", "stop_count", "distinct_stops", reports.DENSITY_COL]
    assert_rows(
        access.stop_density(*village).select(*columns),
        [("west", 4, 2, 1.0), ("east", 2, 1, 0.5), ("unmapped", 0, 0, None)],
    )
    distinct_density_df = access.stop_density(*village, per="distinct_stops").select(
        reports.DENSITY_COL
    )
    assert_rows(distinct_density_df, zip([0.5, 0.25, None]))
    assert [
        stops.export_stops(village[1], deduplicate).count()
        for deduplicate in (False, True)
    ] == [4, 3]


def test_large_block_can_be_covered_by_shape_but_not_by_centroid(village):
    by_shape = dict(rows(access.coverage_by_shape(*village)))
    assert by_shape == {"west": True, "east": True, "unmapped": False}
    assert dict(rows(access.coverage_by_centroid(*village))) == dict.fromkeys(
        by_shape, False
    )
    assert dict(rows(access.coverage_by_centroid(*village, radius_m=900))) == by_shape


@pytest.mark.parametrize(
    "coverage", [access.coverage_by_shape, access.coverage_by_centroid]
)
def test_distance_join_and_nearest_stop_give_same_coverage(
    spark, village, monkeypatch, coverage
):
    corners = [(145.03 + n % 8 / 400, -37.825 + n // 8 / 400) for n in range(64)]
    geometries = [
        to_wkt([[make_box_ring(x, y, x + 0.002, y + 0.002)]]) for x, y in corners
    ] + [None]
    blocks = create_df(
        spark, "mb_code21 string, geom_wkt string", zip(map(str, range(65)), geometries)
    )
    flags = []
    for limit in (10_000, 0):
        monkeypatch.setattr(access, "MAX_PAIRED_RADIUS_M", limit)
        flags.append(dict(rows(coverage(blocks, village[1], 1_800))))
    assert flags[0] == flags[1] and 10 < sum(flags[0].values()) < 55


@pytest.fixture
def measured(spark):
    """Return a factory that builds blocks a, b, c, ... with the given distances and densities."""
    ddl = (
        f"mb_code21 string, {reports.DISTANCE_COL} double, {reports.DENSITY_COL} double"
    )

    def make_blocks(distances, densities=(0.0,) * 9):
        return create_df(spark, ddl, zip("abcdefghi", distances, densities))

    return make_blocks


def test_score_normalizes_each_metric_independently(measured):
    scored_df = access.with_score(
        measured([0.0, 100.0, 300.0, None], [2.0, 0.0, None, 6.0])
    )
    assert [row[-1] for row in rows(scored_df)] == [0.6667, 0.3333, None, None]
    constant_density_df = access.with_score(measured([0.0, 100.0]))
    assert [row[-3:] for row in rows(constant_density_df)] == [
        (None, 1, None),
        (None, 0, None),
    ]


def test_distance_summaries_count_blocks_with_null_distance(measured):
    stats = reports.distance_stats(measured([1.0, 2.0, 4.0, 10.0, None]))
    assert rows(stats) == [(5, 4.25, 3, 1, 10)]
    assert rows(reports.distance_bands(measured([200.0, 200.01, 800.0, None]))) == [
        ("0-200m (Excellent)", 1, 200),
        ("200-400m (Good)", 1, 200.01),
        ("600-800m (Poor)", 1, 800),
        ("800m+ (Very Poor)", 1, None),
    ]


def test_rankings_put_nulls_first_and_break_ties_by_code(spark, measured):
    suburbs = create_df(
        spark, "mb_code_2021 string, sal_name_2021 string", zip("abcd", "wxyz")
    )
    top = reports.isolated_blocks(measured([1.0, 2.5, None, 2.5, 9.0]), suburbs, top=3)
    assert [row[:5] for row in rows(top)] == [
        (1, "c", "y", None, None),
        (2, "b", "x", 2.5, 3),
        (3, "d", "z", 2.5, 3),
    ]


def query_study_rows(select_sql: str, data_dir: str) -> list[tuple]:
    return sql_rows(sql.WITH_STUDY + select_sql, data_dir)


def test_coverage_gaps_are_connected_components_of_uncovered_blocks(spark, awkward_dir):
    uncovered_sql = (
        "edges NATURAL JOIN coverage NATURAL JOIN studied WHERE NOT covered_by_shape"
    )
    vertices = query_study_rows(
        f"SELECT mb_code21, (x0, y0)::text FROM {uncovered_sql}", awkward_dir
    )
    areas = dict(
        query_study_rows(
            f"SELECT DISTINCT mb_code21, areasqkm21 FROM {uncovered_sql}", awkward_dir
        )
    )
    expected = []
    for block in areas:
        component = hops(block, vertices)
        non_null_areas = [
            areas[member] for member in component if areas[member] is not None
        ]
        expected.append(
            (
                block,
                min(component),
                len(component),
                sum(non_null_areas) if non_null_areas else None,
            )
        )
    assert_rows(queries.coverage_gap_clusters(spark, awkward_dir), expected)


def test_rides_are_counted_from_stop_with_most_routes(spark, awkward_dir):
    bus_stop_rows = query_study_rows(
        "SELECT stop_id, route_number, route_name FROM bus_stops", awkward_dir
    )
    stop_routes = list({(row[0], row[1:]) for row in bus_stop_rows})
    route_counts = Counter(stop for stop, _ in stop_routes)
    rides = hops(
        min(route_counts, key=lambda stop: (-route_counts[stop], stop)), stop_routes
    )
    expected = [(stop, count, rides.get(stop)) for stop, count in route_counts.items()]
    assert_rows(queries.rides_to_interchange(spark, awkward_dir), expected)


def test_new_stops_are_sited_at_uncovered_centroids(spark, awkward_dir):
    uncovered_sql = """SELECT centres.* FROM centres NATURAL JOIN centre_coverage
                   WHERE NOT covered_by_centroid"""
    centroids = {
        code: (lon, lat)
        for code, lon, lat in query_study_rows(uncovered_sql, awkward_dir)
    }
    assert_rows(
        queries.new_stop_siting(spark, awkward_dir),
        select_sites_greedily(centroids, 400, 10),
    )


def test_distance_quantiles(spark, awkward_dir):
    nearest = queries.nearest_stop(spark, awkward_dir)
    distances = rows(nearest.select("mb_cat21", reports.DISTANCE_COL).dropna())
    actual = rows(queries.approx_distance_quantiles(spark, awkward_dir))
    assert_percentiles(
        actual,
        group_by_key(distances + [("All", distance_m) for _, distance_m in distances]),
    )


def test_covered_area_share_matches_raster_and_coverage_flags(spark, awkward_dir):
    actual = dict(rows(queries.covered_area_share(spark, awkward_dir)))
    flags = dict(query_study_rows("FROM coverage", awkward_dir))
    points = query_study_rows("SELECT DISTINCT lon, lat FROM bus_stops", awkward_dir)
    blocks_with_area_sql = (
        "SELECT mb_code21, ring FROM rings NATURAL JOIN centres NATURAL JOIN studied"
    )
    rings_by_block = group_by_key(query_study_rows(blocks_with_area_sql, awkward_dir))
    expected = {
        code: raster_coverage_fraction(rings, points, 400)
        for code, rings in rings_by_block.items()
    }
    assert actual == pytest.approx(dict.fromkeys(flags) | expected, abs=0.02)
    assert all(actual[code] == 0 for code in rings_by_block if not flags[code])
