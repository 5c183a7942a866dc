"""Compare every transit query expressible in SQL with a brute-force DuckDB reference."""

from functools import cache

import pytest

from tallygrid.transit import queries, sql
from tests.awkward import copy_inputs
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.transit_feed_load: sql.LOAD_COUNTS,
    queries.region_bus_stops: sql.REGION_BUS_STOPS,
    queries.access_analysis: sql.BLOCK_OVERVIEW,
    queries.transit_end_to_end: sql.SUBURB_SCORES_AFTER_LOAD,
    queries.csv_rejected_lines: sql.REJECTED_LINES,
    queries.shapes_load: sql.TYPED_SHAPES,
    queries.stop_times_staged_load: sql.TYPED_STOP_TIMES,
    queries.area_lookups_load: sql.AREA_ALLOCATIONS,
    queries.block_boundaries_load: sql.BLOCK_BOUNDARIES,
    queries.spatial_grid_layers: sql.CELL_LOADS,
    queries.feed_key_violations: sql.KEY_VIOLATIONS,
    queries.feed_orphan_keys: sql.ORPHAN_KEYS,
    queries.feed_rejection_reasons: sql.REJECTION_REASONS,
    queries.feed_required_nulls: sql.REQUIRED_NULLS,
    queries.stop_points: sql.STOP_POINTS,
    queries.stop_routes: sql.STOP_ROUTES,
    queries.stops_in_blocks: sql.STOPS_IN_BLOCKS,
    queries.block_centroids: sql.BLOCK_CENTROIDS,
    queries.block_stop_density: sql.STOP_DENSITY,
    queries.block_stop_distances: sql.STOP_DISTANCES,
    queries.coverage_by_shape: sql.COVERAGE_BY_SHAPE,
    queries.coverage_by_centroid: sql.COVERAGE_BY_CENTROID,
    queries.coverage_by_map_units: sql.COVERAGE_BY_MAP_UNITS,
    queries.nearest_stop: sql.NEAREST_STOP,
    queries.nearest_stop_by_metres: sql.NEAREST_STOP_BY_METRES,
    queries.access_score: sql.ACCESS_SCORE,
    queries.suburb_concentration: sql.SUBURB_CONCENTRATION,
    queries.densest_blocks: sql.DENSEST_BLOCKS,
    queries.high_density_suburbs: sql.HIGH_DENSITY_SUBURBS,
    queries.mid_density_suburbs: sql.MID_DENSITY_SUBURBS,
    queries.low_density_suburbs: sql.LOW_DENSITY_SUBURBS,
    queries.coverage_summary: sql.COVERAGE_SUMMARY,
    queries.coverage_gaps: sql.COVERAGE_GAPS,
    queries.farthest_blocks: sql.FARTHEST_BLOCKS,
    queries.isolated_blocks: sql.ISOLATED_BLOCKS,
    queries.nearest_stop_disagreements: sql.NEAREST_DISAGREEMENTS,
    queries.distance_stats: sql.DISTANCE_STATS,
    queries.suburbs_beyond_800m: sql.SUBURBS_BEYOND_800M,
    queries.distance_bands: sql.DISTANCE_BANDS,
    queries.suburb_scores: sql.SUBURB_SCORES,
    queries.top_scored_blocks: sql.TOP_SCORED_BLOCKS,
    queries.council_access_summary: sql.COUNCIL_SUMMARY,
    queries.land_use_coverage: sql.LAND_USE_COVERAGE,
    queries.coverage_by_vehicle: sql.COVERAGE_BY_VEHICLE,
    queries.route_sole_coverage: sql.COVERAGE_BY_ROUTE,
    queries.block_service_frequency: sql.SERVICE_FREQUENCY,
    queries.route_path_layer: sql.ROUTE_PATHS,
    queries.timetable_keyed_reads: sql.KEYED_TIMETABLE_READS,
    queries.map_window_extract: sql.MAP_WINDOW_FEATURES,
}


@pytest.fixture(scope="module")
def shared_layers():
    return cache(queries._Layers)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(
    spark, awkward_dir, shared_layers, monkeypatch, query
):
    # Sharing the spatially joined stops across all queries halves this test's runtime.
    monkeypatch.setattr(queries, "_Layers", shared_layers)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    "query", [queries.transit_end_to_end, queries.coverage_summary]
)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


def test_no_block_is_covered_or_scored_without_stops(spark, small_dir, tmp_path):
    data_dir = copy_inputs(
        small_dir, tmp_path, lambda name, t: t[:0] if name == "stops" else t
    )
    overview_df = queries.access_analysis(spark, data_dir)
    assert_matches_sql(overview_df, sql.BLOCK_OVERVIEW, data_dir)
    metric_cols = ["stop_count", "covered_by_shape", "nearest_stop_m", "access_score"]
    assert overview_df.select(*metric_cols).distinct().collect() == [
        (0, False, None, None)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.access_analysis,
        queries.stop_routes,
        queries.feed_rejection_reasons,
        queries.block_service_frequency,
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


def test_globe_spanning_radius_skips_nearest_neighbour_search(
    spark, small_dir, monkeypatch
):
    monkeypatch.delattr(queries.access, "nearest_points")
    assert queries.coverage_by_map_units(spark, small_dir).filter("covered").count() > 0
