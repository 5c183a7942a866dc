"""Build route path geometries from the feed's shape points."""

from pyspark.sql import DataFrame

from tallygrid.functions.geometry import is_valid_coordinate, path_metres
from tallygrid.functions.wkt import line_wkt
from tallygrid.operators.frames import aggregate


def build_route_paths(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each loaded shape as a WKT line, with its length and its trip and route counts.

    Points with invalid coordinates are skipped, and a shape with fewer than two valid points has a
    null geometry. ``collect_list`` holds only the points that the output row must contain anyway.
    """
    point_struct = "struct(shape_pt_sequence, shape_pt_lon AS lon, shape_pt_lat AS lat)"
    is_valid = is_valid_coordinate("shape_pt_lon", "shape_pt_lat")
    sorted_points_expr = (
        f"sort_array(collect_list({point_struct}) FILTER (WHERE {is_valid}))"
    )
    paths = aggregate(shapes, ["shape_id"], points=sorted_points_expr)
    usage_counts = aggregate(
        trips, ["shape_id"], trips="count(*)", routes="count(DISTINCT route_id)"
    )
    paths_with_length = paths.withColumn("metres", path_metres("points"))
    return paths_with_length.join(usage_counts, "shape_id", "left").selectExpr(
        "shape_id",
        "bigint(size(points)) AS point_count",
        f"if(size(points) > 1, {line_wkt('points')}, NULL) AS geom_wkt",
        "if(size(points) > 1, metres, NULL) AS length_m",
        "coalesce(trips, 0) AS trip_count",
        "coalesce(routes, 0) AS route_count",
    )
