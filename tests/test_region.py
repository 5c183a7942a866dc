"""Test that transit pipeline stages compute shared intermediates once, even on dirty input."""

import pytest

from tallygrid.plans.transit import publish_measures, publish_region
from tallygrid.transit import access, stops, tables
from tests.support import assert_rows, create_df, with_read_counter, physical_plan, rows


def make_mesh_block_row(code: str | None, min_lon: float) -> tuple:
    ring = f"{min_lon} 0,{min_lon + 1} 0,{min_lon + 1} 1,{min_lon} 1,{min_lon} 0"
    return code, "Industrial", "Greater Melbourne", 1.0, f"MULTIPOLYGON((({ring})))"


@pytest.fixture
def feed(spark) -> dict:
    """Return a synthetic feed with null and duplicate IDs; stop y lies on a shared block edge."""
    stop_rows = [("x", "X", 0.5, 0.5)] * 2 + [
        ("y", None, 0.5, 1.0),
        (None, "N", 0.5, 4.5),
    ]
    stop_rows += [
        ("z", "Z", 0.5, 6.5),
        ("outside", "O", 0.5, 20.0),
        ("idle", "I", 0.5, 4.5),
    ]
    stop_time_rows = [
        (stop, trip)
        for stop in ("x", "y", "z", "outside", None)
        for trip in ("t", "t", None)
    ]
    trip_rows = [("t", "r1"), ("t", "r1"), ("t", "r2"), ("t", None), (None, "r1")]
    route_rows = [
        (name, None, name, None, 3, None, None) for name in ("r1", "r1", "r2", None)
    ]
    block_rows = [
        make_mesh_block_row("a", 0),
        make_mesh_block_row("b", 1),
        make_mesh_block_row("beside", -1),
        make_mesh_block_row("far", 4),
        make_mesh_block_row(None, 6),
    ]
    return {
        "stops": create_df(spark, tables.STOPS.ddl(), stop_rows),
        "stop_times": create_df(
            spark, "stop_id string, trip_id string", stop_time_rows
        ),
        "trips": create_df(spark, "trip_id string, route_id string", trip_rows),
        "routes": create_df(spark, tables.ROUTES.ddl(), route_rows),
        "mesh_blocks": create_df(
            spark, tables.BLOCKS.ddl(), [*block_rows, make_mesh_block_row("a", 9)]
        ),
    }


def test_publish_region_scans_stop_times_only_for_one_sample_and_one_join(
    feed, folder, either_join
):
    stop_times_df, read_counter = with_read_counter(feed["stop_times"])
    published_df = publish_region(feed | {"stop_times": stop_times_df}, folder)
    assert 0 < read_counter.value <= 2 * feed["stop_times"].count()
    assert_rows(
        published_df,
        rows(
            stops.clip_stops_to_blocks(
                feed, feed["mesh_blocks"], [stops.BUS_ROUTE_TYPE]
            )
        ),
    )
    assert_rows(folder["clip_counts"], [("before_clip", 8), ("after_clip", 8)])


def test_precomputed_counts_select_same_blocks_without_stops_as_join(
    spark, feed, folder
):
    clipped_stops_df = publish_region(feed, folder)
    publish_measures(
        folder["blocks"],
        clipped_stops_df,
        create_df(spark, tables.SUBURBS.ddl(), []),
        folder,
    )
    density_df = folder["density"]
    assert_rows(
        folder["coverage_by_shape"],
        rows(access.coverage_by_shape(density_df, clipped_stops_df)),
    )
    assert_rows(
        folder["nearest"],
        rows(access.with_nearest_distance(density_df, density_df, clipped_stops_df)),
    )
    blocks_without_stops_df = access._get_blocks_without_stops(
        density_df, clipped_stops_df, counted=True
    )
    assert "Join" not in physical_plan(blocks_without_stops_df)
    assert_rows(
        blocks_without_stops_df.select(stops.BLOCK_KEY), zip(["beside", "far", None])
    )
