"""Join GTFS stops to the routes that serve them and the mesh blocks that contain them."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.functions.sql import decode, literal, is_in
from tallygrid.functions.wkt import point_wkt
from tallygrid.operators.frames import extend
from tallygrid.operators.joins import (
    broadcast_if_small,
    fits_in_broadcast,
    lookup_join,
    salted_join,
    hint_shuffle_if_large,
)
from tallygrid.operators.layers import BOUNDS_COLUMNS, make_points, make_polygons
from tallygrid.operators.quality import find_values
from tallygrid.operators.spatial import points_in_polygons
from tallygrid.sources.tables import Tables

BLOCK_KEY = "mb_code21"
ROUTE_KEY = ("route_number", "route_name")

# GTFS route types to keep, or None for all.
RouteTypes = Collection[int] | None

BUS_ROUTE_TYPE = 3

# Vehicle labels by GTFS route type.
VEHICLES = {
    0: "Tram/Light rail",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable tram",
    6: "Aerial lift",
    7: "Funicular",
    11: "Trolleybus",
    12: "Monorail",
}

_POINT_WKT_EXPR = f"{point_wkt('lon', 'lat')} AS geom_wkt"


@dataclass(frozen=True)
class Study:
    """Configuration for a transit accessibility study.

    Attributes:
        region: Case-insensitive prefix of the region name.
        land_uses: Land use categories of the blocks to analyse, matched exactly.
        route_types: GTFS route types to include, or None for all.
        radius_m: Walking distance in metres within which a stop covers a block.
    """

    region: str = "Greater Melbourne"
    land_uses: tuple[str, ...] = ("Industrial", "Primary Production")
    route_types: tuple[int, ...] | None = (BUS_ROUTE_TYPE,)
    radius_m: float = 400

    def region_blocks(self, blocks: DataFrame) -> DataFrame:
        """Filter blocks to the configured region, regardless of land use."""
        return blocks.filter(
            f"startswith(lower(gcc_name21), lower({literal(self.region)}))"
        )

    def studied_blocks(self, blocks: DataFrame) -> DataFrame:
        """Filter blocks to the configured region and land uses."""
        return self.region_blocks(blocks).filter(is_in("mb_cat21", self.land_uses))


DEFAULT_STUDY = Study()


def build_stop_layer(stops: DataFrame) -> DataFrame:
    """Convert stops to a point layer in the same coordinate system as the blocks."""
    return make_points(stops, "stop_lon", "stop_lat")


def export_points(stops: DataFrame) -> DataFrame:
    """Return every stop record with its point geometry as WKT."""
    return build_stop_layer(stops).selectExpr(
        "stop_id", "stop_name", _POINT_WKT_EXPR, "srid"
    )


def get_distinct_routes(routes: DataFrame, route_types: RouteTypes) -> DataFrame:
    """Return distinct route ID, number, name and type rows, optionally filtered by route type."""
    if route_types is not None:
        routes = find_values(routes, "route_type", route_types)
    return routes.selectExpr(
        "route_id",
        "route_short_name AS route_number",
        "route_long_name AS route_name",
        "route_type",
    ).distinct()


def filter_trips_by_route_type(feed: Tables, route_types: RouteTypes) -> DataFrame:
    """Return trips on routes of the given types, or all trips if ``route_types`` is None."""
    if route_types is None:
        return feed["trips"]
    routes = find_values(feed["routes"], "route_type", route_types).select("route_id")
    return lookup_join(feed["trips"], routes, ["route_id"], "left_semi")


def routes_by_stop(feed: Tables, route_types: RouteTypes = None) -> DataFrame:
    """Return the distinct routes serving each stop ID, with their vehicle labels.

    Routes are deduplicated by number, name and type. Trips are filtered by route type before the
    join with ``stop_times``, and the result is reduced to distinct (stop_id, route_id) pairs
    before names are joined. A busy interchange is therefore pre-aggregated to one row per route
    ahead of the shuffle.
    """
    routes = broadcast_if_small(get_distinct_routes(feed["routes"], route_types))
    trips = filter_trips_by_route_type(feed, route_types).select("trip_id", "route_id")
    stop_times = feed["stop_times"].select("stop_id", "trip_id")
    stop_trips = lookup_join(
        stop_times, hint_shuffle_if_large(trips.distinct()), ["trip_id"]
    )
    pairs = stop_trips.select("stop_id", "route_id").distinct().join(routes, "route_id")
    deduped = pairs.select("stop_id", *ROUTE_KEY, "route_type").distinct()
    return extend(deduped, vehicle=decode("route_type", VEHICLES, otherwise="Other"))


def stop_routes(feed: Tables) -> DataFrame:
    """Return one row per distinct stop record and route serving it, for all route types."""
    stops = export_points(feed["stops"]).drop("srid").distinct()
    return _join_routes(broadcast_if_small(stops), feed, route_types=None)


def get_served_stops(
    feed: Tables, route_types: RouteTypes, routes: DataFrame | None = None
) -> DataFrame:
    """Return a point layer with one row per distinct stop record and route serving it.

    Args:
        routes: Optional stored or checkpointed output of :func:`routes_by_stop` for the same feed
            and route types. If provided, ``stop_times`` is not read.
    """
    return _join_routes(
        broadcast_if_small(_get_distinct_stops(feed)), feed, route_types, routes
    )


def clip_stops_to_blocks(
    feed: Tables,
    blocks: DataFrame,
    route_types: RouteTypes,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`get_served_stops` rows once per containing block, with the block code.

    A stop on the boundary between two blocks appears twice. The spatial join runs before the route
    join, so the point-in-polygon test is not repeated for each route serving a stop.
    """
    polygons = make_polygons(blocks).select(BLOCK_KEY, "geom", *BOUNDS_COLUMNS)
    return _join_routes(
        points_in_polygons(_get_distinct_stops(feed), polygons),
        feed,
        route_types,
        routes,
    )


def export_stops(stops: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Format the output of :func:`clip_stops_to_blocks` with point geometries as WKT.

    Set ``deduplicate`` to drop the duplicate rows produced by stops on shared block boundaries.
    """
    exported = stops.selectExpr(
        "stop_id", "stop_name", _POINT_WKT_EXPR, *ROUTE_KEY, "vehicle"
    )
    return exported.distinct() if deduplicate else exported


def _get_distinct_stops(feed: Tables) -> DataFrame:
    return (
        build_stop_layer(feed["stops"])
        .select("stop_id", "stop_name", "lon", "lat", "srid")
        .distinct()
    )


def _join_routes(
    stops: DataFrame,
    feed: Tables,
    route_types: RouteTypes,
    stored_routes: DataFrame | None = None,
) -> DataFrame:
    routes = (
        routes_by_stop(feed, route_types) if stored_routes is None else stored_routes
    )
    if fits_in_broadcast(stops):
        return stops.join(routes, "stop_id")
    # Detect skewed keys from stop_times unless the routes are already materialised. A stop can only
    # have many routes if it has many stop times, which are far cheaper to sample.
    sample_source = feed["stop_times"] if stored_routes is None else stored_routes
    joined = salted_join(routes, stops, ["stop_id"], keys_from=sample_source)
    return joined.select(*stops.columns, *routes.drop("stop_id").columns)


def with_suburb(blocks: DataFrame, suburbs: DataFrame, how: str = "inner") -> DataFrame:
    """Add each block's ``suburb_name``. An inner join drops blocks missing from ``suburbs``.

    The suburb lookup is never broadcast. It has a row for every block and compresses so well that
    a few megabytes on disk can expand to hundreds in memory.
    """
    names = suburbs.selectExpr(
        f"mb_code_2021 AS {BLOCK_KEY}", "sal_name_2021 AS suburb_name"
    )
    return blocks.join(names.hint("merge"), BLOCK_KEY, how)


def stops_in_blocks(
    stops: DataFrame, blocks: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Left join each distinct stop position to its containing blocks, with nulls if unmatched."""
    columns = ["stop_id", "lon", "lat"]
    positions = build_stop_layer(stops).select(*columns).dropna().distinct()
    polygons = make_polygons(blocks).select(
        BLOCK_KEY, "mb_cat21", "geom", *BOUNDS_COLUMNS
    )
    matched = with_suburb(points_in_polygons(positions, polygons), suburbs, "left")
    return positions.join(matched, columns, "left").selectExpr(
        "stop_id",
        "lon AS stop_lon",
        "lat AS stop_lat",
        BLOCK_KEY,
        "mb_cat21",
        "suburb_name",
    )
