"""Access measures for each block: stop density, coverage, nearest stop and access score.

``blocks`` has one row per block code, either with boundary text or as a polygon layer. ``stops``
is the output of :func:`tallygrid.transit.stops.clip_stops_to_blocks` for at least these blocks. It
is scanned several times, so it should be stored or checkpointed. It already includes the block
that contains each stop, so no measure has to repeat the point-in-polygon test.

Set ``counted`` when ``blocks`` is the stored :func:`stop_density` output for the same ``stops``.
Its counts are then reused to identify blocks without stops, instead of recomputing them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygrid.functions.metrics import DEGREES, METRES, DistanceMetric
from tallygrid.functions.numbers import min_max_scaled, round_double
from tallygrid.operators.area import compute_covered_share
from tallygrid.operators.frames import aggregate, extend
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.layers import points_to_polygons, centroids, make_polygons
from tallygrid.operators.nearest import nearest_points, prepare_nearest_search
from tallygrid.operators.spatial import points_near_points, points_near_polygons
from tallygrid.transit.stops import BLOCK_KEY, DEFAULT_STUDY

WALK_RADIUS_M = DEFAULT_STUDY.radius_m
MAX_PAIRED_RADIUS_M = 1_500


def join_block_measure(blocks: DataFrame, measure: DataFrame) -> DataFrame:
    """Left join ``measure``, which must have at most one row per block, onto ``blocks``."""
    return blocks.join(broadcast_if_small(measure), BLOCK_KEY, "left")


def stop_density(
    blocks: DataFrame, stops: DataFrame, per: str = "stop_count"
) -> DataFrame:
    """Add ``stop_count``, ``distinct_stops`` and the density of column ``per`` per square km.

    ``stop_count`` counts the rows of ``stops`` at positions within the block. A stop therefore
    counts once per route. On a shared boundary, each touching block also counts the rows that the
    stop has for the other touching blocks.
    """
    position_cols = ["stop_id", "lon", "lat"]
    position_counts = aggregate(stops, position_cols, stop_rows="count(*)")
    block_positions = (
        stops.select(*position_cols, BLOCK_KEY)
        .distinct()
        .join(broadcast_if_small(position_counts), position_cols)
    )
    counts = aggregate(
        block_positions,
        [BLOCK_KEY],
        _rows="sum(stop_rows)",
        _ids="count(DISTINCT stop_id)",
    )
    blocks_with_counts = join_block_measure(blocks, counts).selectExpr(
        *blocks.columns,
        "coalesce(_rows, 0) AS stop_count",
        "coalesce(_ids, 0) AS distinct_stops",
    )
    return extend(
        blocks_with_counts, stop_density_per_km2=f"try_divide({per}, areasqkm21)"
    )


def stop_distances(
    blocks: DataFrame, stops: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Return ``distance_m`` for each block and each stop ID within the radius of its polygon."""
    positions = stops.select("stop_id", "lon", "lat").distinct()
    nearby_pairs = points_near_polygons(positions, make_polygons(blocks), radius_m)
    return aggregate(nearby_pairs, [BLOCK_KEY, "stop_id"], distance_m="min(distance)")


def coverage_by_shape(
    blocks: DataFrame,
    stops: DataFrame,
    radius: float = WALK_RADIUS_M,
    metric: DistanceMetric = METRES,
    counted: bool = False,
) -> DataFrame:
    """Return each block code with ``covered``: whether a stop is within the radius of its polygon.

    With a district-sized radius, a distance join would pair each block with every stop in the
    district, so a nearest-stop search is used instead. A radius that spans the globe needs no search.
    """
    blocks_without_stops = _get_blocks_without_stops(blocks, stops, counted)
    if _exceeds_max_paired_radius(radius, metric):
        covered_blocks = _find_covered_by_nearest_stop(
            blocks_without_stops, stops, radius, metric
        )
    else:
        positions = stops.select("lon", "lat").distinct()
        covered_blocks = points_near_polygons(
            positions, blocks_without_stops, radius, metric
        )
    return _flag_covered_blocks(
        blocks, covered_blocks.select(BLOCK_KEY).union(stops.select(BLOCK_KEY))
    )


def coverage_by_centroid(
    blocks: DataFrame, stops: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Like :func:`coverage_by_shape`, but measure distance from the block's centroid."""
    if _exceeds_max_paired_radius(radius_m, METRES):
        centroid_polygons = points_to_polygons(
            centroids(make_polygons(blocks), BLOCK_KEY), BLOCK_KEY
        )
        return _flag_covered_blocks(
            blocks,
            _find_covered_by_nearest_stop(centroid_polygons, stops, radius_m, METRES),
        )
    return _flag_covered_blocks(blocks, stops_near_centres(blocks, stops, radius_m))


def stops_near_centres(
    blocks: DataFrame, stops: DataFrame, radius_m: float
) -> DataFrame:
    """Return ``distance`` for each block and each stop position within the radius of its centroid."""
    block_centroids = centroids(make_polygons(blocks), BLOCK_KEY)
    return points_near_points(
        block_centroids, stops.select("lon", "lat").distinct(), radius_m
    )


def estimate_covered_area(
    blocks: DataFrame, stops: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Return each block code with the estimated ``covered_share`` of its area; null if it has no area."""
    shares = compute_covered_share(stops, make_polygons(blocks), BLOCK_KEY, radius_m)
    return join_block_measure(blocks.select(BLOCK_KEY), shares)


def nearest_stop(
    blocks: DataFrame,
    stops: DataFrame,
    rank_by: DistanceMetric = DEGREES,
    counted: bool = False,
) -> DataFrame:
    """Return the nearest ``stop_id`` and ``nearest_stop_m`` for each block that has a boundary.

    Any other block that contains a stop is also included. By default, stops are ranked by planar
    distance in degrees, so another stop may be closer in metres. Pass ``rank_by=METRES`` to find it.
    """
    return prepare_nearest_stop_search(blocks, stops, counted)(rank_by)


def prepare_nearest_stop_search(
    blocks: DataFrame, stops: DataFrame, counted: bool = False
) -> Callable[[DistanceMetric], DataFrame]:
    """Return :func:`nearest_stop` as a function of the metric, so metrics share one search tree."""
    contained_stops = aggregate(
        stops, [BLOCK_KEY], stop_id="min(stop_id)", nearest_stop_m="0D"
    )
    find_nearest = prepare_nearest_search(
        stops, _get_blocks_without_stops(blocks, stops, counted), BLOCK_KEY, "stop_id"
    )
    return lambda rank_by: contained_stops.union(
        find_nearest(rank_by).select(BLOCK_KEY, "stop_id", "metres")
    )


def with_nearest_distance(
    density: DataFrame, blocks: DataFrame, stops: DataFrame, counted: bool = False
) -> DataFrame:
    """Add ``nearest_stop_m`` to the :func:`stop_density` output for ``blocks``."""
    return join_block_measure(
        density, nearest_stop(blocks, stops, counted=counted).drop("stop_id")
    )


def with_score(nearest: DataFrame) -> DataFrame:
    """Add ``access_score``, the mean of min-max scaled density ``d_norm`` and proximity ``m_norm``.

    Both range from 0 for the worst block to 1 for the best, and are null if the measure is null or
    constant across blocks. ``nearest`` is scanned twice, so it should be stored or checkpointed.
    """
    bounds = nearest.selectExpr(
        """struct(min(stop_density_per_km2) AS sparsest, max(stop_density_per_km2) AS densest,
                  min(nearest_stop_m) AS closest, max(nearest_stop_m) AS farthest)"""
    )
    scaled_density = min_max_scaled(
        "stop_density_per_km2", "_limits.sparsest", "_limits.densest"
    )
    scaled_distance = min_max_scaled(
        "nearest_stop_m", "_limits.closest", "_limits.farthest"
    )
    scaled = nearest.withColumn("_limits", bounds.scalar()).selectExpr(
        *nearest.columns,
        f"{scaled_density} AS d_norm",
        f"1 - {scaled_distance} AS m_norm",
    )
    return extend(scaled, access_score=round_double("(d_norm + m_norm) / 2", 4))


def _exceeds_max_paired_radius(radius: float, metric: DistanceMetric) -> bool:
    return metric.lat_reach(radius) > METRES.lat_reach(MAX_PAIRED_RADIUS_M)


def _find_covered_by_nearest_stop(
    polygons: DataFrame, stops: DataFrame, radius: float, metric: DistanceMetric
) -> DataFrame:
    any_stop = stops.select("lon", "lat").first()
    if any_stop and radius >= metric.farthest_from(*any_stop):
        return polygons.filter("geom IS NOT NULL")
    nearest = nearest_points(stops, polygons, BLOCK_KEY, "stop_id", metric)
    return nearest.filter(f"{metric.value} <= {radius}")


def _get_blocks_without_stops(
    blocks: DataFrame, stops: DataFrame, counted: bool
) -> DataFrame:
    """Return the polygon layer of blocks without stops, the only ones that need a spatial search."""
    if counted:
        return make_polygons(blocks.filter("stop_count = 0"))
    # Force a sort-merge join: block codes compress so well that file size understates broadcast size.
    blocks_with_stops = stops.select(BLOCK_KEY).distinct().hint("merge")
    return make_polygons(blocks.join(blocks_with_stops, BLOCK_KEY, "left_anti"))


def _flag_covered_blocks(blocks: DataFrame, covered_blocks: DataFrame) -> DataFrame:
    """Flag the blocks present in ``covered_blocks``, which may have duplicates, in one shuffle."""
    tagged_keys = blocks.selectExpr(BLOCK_KEY, "false AS hit").union(
        covered_blocks.selectExpr(BLOCK_KEY, "true")
    )
    flags = aggregate(
        tagged_keys, [BLOCK_KEY], covered="bool_or(hit)", listed="NOT bool_and(hit)"
    )
    return flags.filter("listed").drop("listed")
