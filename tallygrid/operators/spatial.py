"""Spatial joins: point-in-polygon joins, and distance joins against points or polygons.

Each runs an equi-join on grid cells, a bounding box filter in generated code, and an exact test
on the remaining candidate pairs. Layers must not cross the antimeridian or a pole.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.functions.geometry import distance_to, holds, meets_box
from tallygrid.functions.metrics import METRES, DistanceMetric
from tallygrid.functions.sql import literal
from tallygrid.operators.frames import extend_without_inlining, extend, unpack
from tallygrid.operators.grid import CELL_SIZES, box_join
from tallygrid.operators.layers import BOUNDS_COLUMNS, get_bounds_columns

_SEARCH_BOX = ("_west", "_south", "_east", "_north")


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, cell_sizes: Sequence[float] = CELL_SIZES
) -> DataFrame:
    """Join each point to every polygon that contains it, adding the polygon's attribute columns.

    Boundaries are inclusive, so a point on a shared edge matches both polygons. A point inside
    a hole does not match.
    """
    pairs = box_join(polygons, points, BOUNDS_COLUMNS, cell_sizes)
    return pairs.filter(holds("geom", "lon", "lat")).drop(
        "geom", "status", *BOUNDS_COLUMNS
    )


def points_near_polygons(
    points: DataFrame,
    polygons: DataFrame,
    radius: float,
    metric: DistanceMetric = METRES,
) -> DataFrame:
    """Join each point to every polygon within ``radius`` (inclusive), adding ``distance``.

    The distance is 0 if the polygon contains the point. Otherwise it is measured to the nearest
    point on any ring.
    """
    pairs = buffered_box_join(points, polygons, BOUNDS_COLUMNS, radius, metric)
    columns = [
        name
        for name in pairs.columns
        if name not in ("geom", "status", *BOUNDS_COLUMNS)
    ]
    return (
        unpack(pairs, distance_to("geom", "lon", "lat"))
        .selectExpr(*columns, f"{metric.value} AS distance")
        .filter(f"distance <= {literal(float(radius))}")
    )


def points_near_points(
    origins: DataFrame,
    points: DataFrame,
    radius: float,
    metric: DistanceMetric = METRES,
) -> DataFrame:
    """Join each origin to every point within ``radius`` (inclusive), adding ``distance``.

    The origin's coordinates are renamed to ``origin_lon`` and ``origin_lat``.
    """
    origin_cols = ("origin_lon", "origin_lat")
    renamed = origins.withColumnsRenamed(dict(zip(("lon", "lat"), origin_cols)))
    cell_size = max(3 * metric.lat_reach(radius), CELL_SIZES[0] / 64)
    pairs = buffered_box_join(
        points, renamed, origin_cols * 2, radius, metric, [cell_size]
    )
    with_distance = extend_without_inlining(
        pairs, distance=metric.between(*origin_cols, "lon", "lat")
    )
    return with_distance.filter(f"distance <= {literal(float(radius))}")


def filter_by_bbox(layer: DataFrame, bbox: Sequence[float]) -> DataFrame:
    """Return the points or polygons that intersect a (west, south, east, north) bounding box."""
    bbox_exprs = dict(zip(_SEARCH_BOX, map(literal, map(float, bbox)), strict=True))
    west, south, east, north = get_bounds_columns(layer)
    candidates = extend(layer, **bbox_exprs).filter(
        f"{west} <= _east AND {east} >= _west AND {south} <= _north AND {north} >= _south"
    )
    matches = (
        candidates.filter(meets_box("geom", *bbox_exprs))
        if "geom" in layer.columns
        else candidates
    )
    return matches.drop(*bbox_exprs)


def buffered_box_join(
    points: DataFrame,
    boxes: DataFrame,
    bounds: Sequence[str],
    radius: float,
    metric: DistanceMetric,
    cell_sizes: Sequence[float] = CELL_SIZES,
) -> DataFrame:
    """Run :func:`box_join` with each box buffered to include all points within ``radius``."""
    west, south, east, north = bounds
    lat_buffer = literal(metric.lat_reach(radius))
    max_abs_lat = f"greatest({north}, -{south}) + {lat_buffer}"
    lon_buffer = f"least({lat_buffer} / {metric.lon_weight(max_abs_lat)}, 360D)"
    buffered = extend_without_inlining(
        boxes,
        _west=f"{west} - {lon_buffer}",
        _south=f"{south} - {lat_buffer}",
        _east=f"{east} + {lon_buffer}",
        _north=f"{north} + {lat_buffer}",
    )
    return box_join(buffered, points, _SEARCH_BOX, cell_sizes).drop(*_SEARCH_BOX)
