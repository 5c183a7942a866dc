"""Test that tables scaling with block or trip count are not broadcast, even if they compress well."""

from tallygrid.sources.sizes import estimate_size_bytes
from tallygrid.transit import reports
from tallygrid.transit.stops import routes_by_stop
from tests.support import create_df, physical_plan


def test_reports_do_not_broadcast_block_level_tables(spark, folder):
    def write_table(name: str, key: str, *columns: str):
        return folder.write(
            name, spark.range(50_000).selectExpr(f"string(id) AS {key}", *columns)
        )

    measures = ("stop_count", reports.DENSITY_COL, reports.DISTANCE_COL, "access_score")
    score_df = write_table(
        "score", "mb_code21", "'Industrial' mb_cat21", *(f"1D {m}" for m in measures)
    )
    suburbs_df = write_table(
        "suburbs", "mb_code_2021", "string(id DIV 100) AS sal_name_2021"
    )
    coverage_df = write_table("coverage", "mb_code21", "id % 2 = 0 AS covered")
    overview_df = reports.block_overview(score_df, coverage_df, coverage_df, suburbs_df)
    for report_df in (overview_df, reports.suburb_scores(score_df, suburbs_df)):
        assert "Broadcast" not in physical_plan(report_df)
    assert (
        overview_df.filter("covered_by_shape AND suburb_name IS NOT NULL").count()
        == 25_000
    )


def test_large_trips_table_is_not_broadcast_after_column_pruning(
    spark, folder, spark_setting
):
    ids_df = spark.range(20_000).selectExpr("id", "string(id) AS trip_id")
    trips_df = folder.write(
        "trips", ids_df.selectExpr("*", "'r' AS route_id", "'s' AS service_id")
    )
    stop_times_df = folder.write(
        "calls", ids_df.selectExpr("trip_id", "md5(trip_id) AS stop_id")
    )
    routes_schema = "route_id string, route_short_name string, route_long_name string, route_type int"
    feed = {
        "trips": trips_df,
        "stop_times": stop_times_df,
        "routes": create_df(spark, routes_schema, [("r", "1", "A", 3)]),
    }
    spark_setting(
        "spark.sql.autoBroadcastJoinThreshold", str(estimate_size_bytes(trips_df) - 1)
    )
    stop_routes_df = routes_by_stop(feed)
    assert "SortMergeJoin" in physical_plan(stop_routes_df)
    assert stop_routes_df.count() == 20_000
