"""Network planning analyses: service coverage, coverage gaps and new stop site selection.

See :mod:`tallygrid.transit.access` for the ``blocks`` and ``stops`` inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.operators.frames import aggregate, union_all
from tallygrid.operators.graph import connected_components, shortest_hop_counts
from tallygrid.operators.joins import broadcast_if_small, lookup_join
from tallygrid.operators.layers import centroids, make_polygons, extract_vertices
from tallygrid.operators.siting import select_max_coverage_sites
from tallygrid.operators.spatial import points_near_points
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.transit.access import (
    WALK_RADIUS_M,
    join_block_measure,
    stops_near_centres,
)
from tallygrid.transit.stops import BLOCK_KEY, ROUTE_KEY


def land_use_coverage(
    blocks: DataFrame, stops: DataFrame, radii_m: Sequence[int] = (200, 400, 600, 800)
) -> DataFrame:
    """Count the blocks with a stop within each radius of their centroid, by land use."""
    nearby_stops = stops_near_centres(blocks, stops, max(radii_m))
    distances = aggregate(nearby_stops, [BLOCK_KEY], distance="min(distance)")
    radius_aggs = {
        f"within_{radius}m": f"count_if(distance <= {radius})" for radius in radii_m
    }
    block_distances = join_block_measure(
        blocks.select(BLOCK_KEY, "mb_cat21"), distances
    )
    return aggregate(
        block_distances, ["mb_cat21"], total_blocks="count(*)", **radius_aggs
    )


def compute_exclusive_coverage(
    blocks: DataFrame,
    stops: DataFrame,
    service_cols: Sequence[str],
    radius_m: float = WALK_RADIUS_M,
) -> DataFrame:
    """Count the stops and covered block centroids of each service, such as a route or vehicle type.

    ``sole_blocks`` counts the blocks that are covered by that service only.
    """
    service_expr = f"struct({', '.join(service_cols)}) AS service"
    stop_points = checkpoint_df(stops.selectExpr(service_expr, "stop_id", "lon", "lat"))
    block_centroids = centroids(make_polygons(blocks), BLOCK_KEY)
    nearby_pairs = points_near_points(
        block_centroids, stop_points.drop("stop_id").distinct(), radius_m
    )
    block_services = nearby_pairs.select(BLOCK_KEY, "service").distinct()
    service_counts = aggregate(
        block_services, [BLOCK_KEY], service="first(service)", services="count(*)"
    )
    combined = union_all(
        [
            stop_points.select("service", "stop_id").distinct(),
            block_services.selectExpr("service", "true AS covers"),
            service_counts.filter("services = 1").selectExpr(
                "service", "true AS alone"
            ),
        ]
    )
    totals = aggregate(
        combined,
        ["service"],
        stop_count="count(stop_id)",
        covered_blocks="count(covers)",
        sole_blocks="count(alone)",
    )
    return totals.select("service.*", "stop_count", "covered_blocks", "sole_blocks")


def find_uncovered_blocks(blocks: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the uncovered blocks as a polygon layer, excluding those with no geometry."""
    uncovered = broadcast_if_small(coverage.filter("NOT covered"))
    return make_polygons(blocks.join(uncovered, BLOCK_KEY, "left_semi")).filter(
        "geom IS NOT NULL"
    )


def cluster_coverage_gaps(uncovered_blocks: DataFrame) -> DataFrame:
    """Assign each uncovered block to a gap, a connected component of blocks that share vertices."""
    polygons = checkpoint_df(uncovered_blocks.select(BLOCK_KEY, "areasqkm21", "geom"))
    components = connected_components(
        extract_vertices(polygons, BLOCK_KEY), BLOCK_KEY, "struct(lon, lat)"
    )
    block_components = checkpoint_df(
        join_block_measure(polygons, components).selectExpr(
            BLOCK_KEY, "areasqkm21", f"coalesce(component, {BLOCK_KEY}) AS component"
        )
    )
    gap_stats = aggregate(
        block_components,
        ["component"],
        gap_id=f"min({BLOCK_KEY})",
        gap_blocks="count(*)",
        gap_area_km2="sum(areasqkm21)",
    )
    return lookup_join(block_components, gap_stats, ["component"]).drop(
        "component", "areasqkm21"
    )


def select_new_stop_sites(
    uncovered_blocks: DataFrame, num_sites: int = 10, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Select the uncovered block centroids where a new stop would cover the most other such centroids."""
    selected_sites = select_max_coverage_sites(
        centroids(uncovered_blocks, BLOCK_KEY), BLOCK_KEY, radius_m, num_sites
    )
    return selected_sites.withColumnsRenamed({"lon": "site_lon", "lat": "site_lat"})


def rides_to_interchange(stops: DataFrame) -> DataFrame:
    """Return each stop's route count and minimum number of rides to the main interchange.

    The interchange is the stop with the most routes. ``rides`` is null if it is unreachable.
    """
    route_expr = f"struct({', '.join(ROUTE_KEY)}) AS route"
    stop_routes = checkpoint_df(stops.selectExpr("stop_id", route_expr).distinct())
    route_counts = aggregate(stop_routes, ["stop_id"], route_count="count(*)")
    interchange = route_counts.orderBy(
        "route_count", "stop_id", ascending=[False, True]
    ).limit(1)
    ride_counts = shortest_hop_counts(
        interchange, stop_routes, "stop_id", "route"
    ).toDF("stop_id", "rides")
    return route_counts.join(broadcast_if_small(ride_counts), "stop_id", "left")
