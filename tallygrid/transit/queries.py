"""Predefined transit queries, each taking a SparkSession and the input data directory.

Queries that write output use a new scratch folder. To configure the folder, region, land uses or
thresholds, call the underlying functions directly.
"""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallygrid.concurrency import map_concurrently, run_concurrently
from tallygrid.functions.metrics import DEGREES, METRES
from tallygrid.operators.frames import aggregate, union_with_labels
from tallygrid.operators.grid import index_layer_by_grid
from tallygrid.operators.layers import centroids, describe_polygons, make_polygons
from tallygrid.operators.loading import QUARANTINE, LoadedTables, get_accepted_rows
from tallygrid.plans import transit as plan
from tallygrid.sources import catalog, csv
from tallygrid.sources.scratch import checkpoint_df, scratch_folder
from tallygrid.sources.tables import LazyTables, Tables
from tallygrid.transit import (
    access,
    feed,
    maps,
    paths,
    planning,
    reports,
    service,
    stops,
    tables,
)
from tallygrid.transit.reports import DENSITY_COL, DISTANCE_COL
from tallygrid.transit.stops import BLOCK_KEY, DEFAULT_STUDY, ROUTE_KEY, Study
from tallygrid.transit.timetable import Timetable
from tallygrid.warehouse.sources import ADDRESS

STORAGE_CELL_SIZE = 1 / 128


class _Layers:
    """Lazily built layers for a study, based on the unvalidated extracts."""

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.inputs = tables.read_unvalidated_feed(spark, data_dir)
        self.study = study
        self.region = study.region_blocks(self.inputs["mesh_blocks"])
        self.blocks = study.studied_blocks(self.inputs["mesh_blocks"])

    @cached_property
    def suburbs(self) -> DataFrame:
        return self.inputs["block_suburbs"]

    def stops_with(self, *columns: str) -> DataFrame:
        clipped = stops.clip_stops_to_blocks(
            self.inputs, self.region, self.study.route_types
        )
        return clipped.select("stop_id", "lon", "lat", *columns)

    @cached_property
    def stops(self) -> DataFrame:
        return checkpoint_df(self.stops_with(BLOCK_KEY))

    @cached_property
    def density(self) -> DataFrame:
        return access.stop_density(
            self.blocks.select(BLOCK_KEY, "mb_cat21", "areasqkm21"), self.stops
        )

    @cached_property
    def by_shape(self) -> DataFrame:
        return access.coverage_by_shape(self.blocks, self.stops, self.study.radius_m)

    @cached_property
    def by_centroid(self) -> DataFrame:
        return access.coverage_by_centroid(self.blocks, self.stops, self.study.radius_m)

    @cached_property
    def nearest(self) -> DataFrame:
        return access.with_nearest_distance(self.density, self.blocks, self.stops)

    @cached_property
    def score(self) -> DataFrame:
        return access.with_score(checkpoint_df(self.nearest))


def _read_feed_for_audit(spark: SparkSession, data_dir: str, *typed: str) -> Tables:
    """Read the unvalidated extracts, using the successfully parsed rows for the ``typed`` sources."""
    screened = feed.screen_extracts(spark, data_dir)
    parsed_tables = {
        name: get_accepted_rows(screened[name], tables.LOAD_SPECS[name])
        for name in typed
    }
    return tables.read_unvalidated_feed(spark, data_dir) | parsed_tables


def _load_feed(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Concurrently load only the named tables and their parent tables."""
    screened = feed.screen_extracts(spark, data_dir)
    loaded = feed.load_tables_lazily(screened, scratch_folder(spark, "feed"))
    map_concurrently(spark, loaded.__getitem__, names)
    return loaded


# Publishing


def transit_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the feed and census tables, and return loaded and rejected row counts."""
    return feed.load_tables(
        feed.screen_extracts(spark, data_dir), scratch_folder(spark, "feed")
    )


def region_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region's blocks and the bus stop and route pairs within them."""
    inputs = tables.read_unvalidated_feed(spark, data_dir)
    return stops.export_stops(
        plan.publish_region(inputs, scratch_folder(spark, "region"))
    )


def access_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all access metrics and reports, and return the metrics for each block in the study."""
    layers = _Layers(spark, data_dir)
    folder = scratch_folder(spark, "access")
    return plan.publish_access(layers.blocks, layers.stops, layers.suburbs, folder)


def transit_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the feed load, then resume it and return the suburb ranking."""
    output_dir = scratch_folder(spark, "transit").path
    plan.run_transit(spark, data_dir, output_dir, stop_after="feed")
    output = plan.run_transit(spark, data_dir, output_dir)
    return output.subfolder("access/reports")["suburb_scores"]


def timetable_keyed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full timetable keyed by stop and by route, then look up two stops and two routes."""
    timetable = Timetable(scratch_folder(spark, "timetable"))
    timetable.publish(_load_feed(spark, data_dir, "stop_times"))
    lookups = {
        "stop": timetable.calls_at(["1000", "1165"]),
        "route": timetable.trips_of(["3-0000001-1", "3-0000004-1"]),
    }
    stop_time_cols = "stop_sequence", "stop_id", "arrival_time", "departure_time"
    trip_cols = "route_id", "service_id", "trip_headsign"
    return union_with_labels(lookups, "request").select(
        "request", "trip_id", *stop_time_cols, *trip_cols
    )


def route_path_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every shape as a line, with its length and the trips and routes that use it."""
    loaded = _load_feed(spark, data_dir, "shapes", "trips")
    layer = paths.build_route_paths(loaded["shapes"], loaded["trips"])
    return scratch_folder(spark, "layers").write("route_paths", layer)


def map_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region's spatially indexed layers and extract the features in a bounding box."""
    layers_folder = scratch_folder(spark, "published")
    plan.publish_layers(tables.read_unvalidated_feed(spark, data_dir), layers_folder)
    bbox = 144.97, -37.83, 145.04, -37.79
    return maps.extract_window(layers_folder, bbox, scratch_folder(spark, "window"))


# Individual loads


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that cannot be loaded and return them with their rejection reason."""
    rejected = csv.find_rejected_lines(
        csv.read_lines(spark, data_dir), [ADDRESS, *tables.LINE_SOURCES]
    )
    quarantined = scratch_folder(spark, QUARANTINE).write(csv.CSV_LINES.name, rejected)
    return quarantined.select("file_path", "line_no", "source_name", "reason")


def shapes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the route shapes twice; the load is idempotent, so the result matches a single load."""
    screened = feed.screen_extracts(spark, data_dir)["shapes"]
    loaded = LoadedTables(scratch_folder(spark, "feed"))
    loaded.load("shapes", screened)
    return loaded.load("shapes", screened)


def stop_times_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw stop times from strings, quarantine malformed rows and return the loaded rows."""
    screened = feed.screen_extracts(spark, data_dir)["stop_times"]
    return LoadedTables(scratch_folder(spark, "feed")).load("stop_times", screened)


def area_lookups_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the block-to-council and block-to-suburb lookup tables and return them combined."""
    screened = feed.screen_extracts(spark, data_dir)
    loaded = LoadedTables(scratch_folder(spark, "areas"))
    councils, suburbs = map_concurrently(
        spark, lambda name: loaded.load(name, screened[name]), ["lga", "block_suburbs"]
    )
    return feed.area_allocations(councils, suburbs)


def block_boundaries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks as a polygon layer and report each polygon's status, structure and extent."""
    blocks = make_polygons(tables.read_extracts(spark, data_dir)["mesh_blocks"])
    return describe_polygons(
        scratch_folder(spark, "layers").write("blocks", blocks), BLOCK_KEY
    )


def spatial_grid_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write blocks and stops indexed by grid cell, and count both in each non-empty cell."""
    inputs = tables.read_extracts(spark, data_dir)
    indexed_layers = scratch_folder(spark, "layers").write_all(
        LazyTables(
            blocks=lambda: index_layer_by_grid(
                checkpoint_df(make_polygons(inputs["mesh_blocks"])), STORAGE_CELL_SIZE
            ),
            stops=lambda: index_layer_by_grid(
                stops.build_stop_layer(inputs["stops"]), STORAGE_CELL_SIZE
            ),
        )
    )
    cell_cols = ["cell_x", "cell_y"]
    return aggregate(
        union_with_labels(
            {name: layer.select(*cell_cols) for name, layer in indexed_layers.items()},
            "layer",
        ),
        cell_cols,
        block_count="count_if(layer = 'blocks')",
        stop_count="count_if(layer = 'stops')",
    )


# Feed audits


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the feed."""
    typed_sources = ("agency", "calendar", "calendar_dates", "shapes", "stop_times")
    return feed.key_violations(_read_feed_for_audit(spark, data_dir, *typed_sources))


def feed_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the feed that have no matching parent row."""
    return feed.find_orphan_keys(
        _read_feed_for_audit(spark, data_dir, "agency", "calendar", "calendar_dates")
    )


def feed_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and census tables, and count the quarantined rows by table and reason."""
    folder = scratch_folder(spark, "feed")
    feed.load_tables(feed.screen_extracts(spark, data_dir), folder)
    return feed.count_rejection_reasons(folder)


def feed_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column of the main feed tables."""
    return feed.count_required_nulls(tables.read_unvalidated_feed(spark, data_dir))


def schema_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the extracts to a new catalog schema, then discover its tables and count their rows."""
    schema = f"transit_{uuid.uuid4().hex[:12]}"
    location = scratch_folder(spark, "schema").path
    catalog.save_tables(spark, schema, tables.read_extracts(spark, data_dir), location)
    return catalog.schema_row_counts(spark, schema)


# Stops and blocks


def stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stop in the feed with its point geometry as text."""
    return stops.export_points(tables.read_extracts(spark, data_dir)["stops"])


def stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes that serve each stop, across all transport modes."""
    return stops.stop_routes(tables.read_unvalidated_feed(spark, data_dir))


def stops_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks and suburbs that contain each stop."""
    inputs = tables.read_extracts(spark, data_dir)
    return stops.stops_in_blocks(
        inputs["stops"], inputs["mesh_blocks"], inputs["block_suburbs"]
    )


def block_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of every block."""
    blocks = make_polygons(tables.read_extracts(spark, data_dir)["mesh_blocks"])
    return centroids(blocks, BLOCK_KEY).toDF(BLOCK_KEY, "centroid_lon", "centroid_lat")


# Per-block metrics for industrial and farming blocks


def block_stop_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's bus stop count and stops per square kilometre."""
    return reports.density_listing(_Layers(spark, data_dir).density)


def block_stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bus stop within 400 metres of each block, with its distance."""
    layers = _Layers(spark, data_dir)
    return access.stop_distances(layers.blocks, layers.stops)


def coverage_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each block has a bus stop within 400 metres of any part of its polygon."""
    return _Layers(spark, data_dir).by_shape.toDF(BLOCK_KEY, "covered_400m")


def coverage_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each block has a bus stop within 400 metres of its centroid."""
    return _Layers(spark, data_dir).by_centroid.toDF(BLOCK_KEY, "covered_400m")


def coverage_by_map_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the coverage a GIS reports when a radius of 400 is applied to a layer in degrees.

    Every block with a geometry counts as covered, provided at least one stop exists. Use this
    to reconcile figures produced that way with :func:`coverage_by_shape`.
    """
    layers = _Layers(spark, data_dir)
    return access.coverage_by_shape(layers.blocks, layers.stops, 400, DEGREES)


def covered_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each block's area that is within 400 metres of a bus stop."""
    layers = _Layers(spark, data_dir)
    return access.estimate_covered_area(layers.blocks, layers.stops)


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's distance in metres to its nearest bus stop, ranking stops in degrees."""
    return _Layers(spark, data_dir).nearest.drop("distinct_stops")


def nearest_stop_by_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's nearest bus stop and its distance, ranking stops in metres."""
    layers = _Layers(spark, data_dir)
    nearest = access.nearest_stop(layers.blocks, layers.stops, rank_by=METRES)
    return access.join_block_measure(layers.blocks.select(BLOCK_KEY), nearest).toDF(
        BLOCK_KEY, "stop_id", DISTANCE_COL
    )


def block_service_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's bus frequency and first and last departures, for weekdays and weekends."""
    layers = _Layers(spark, data_dir)
    nearby_stops, loaded = run_concurrently(
        spark,
        lambda: access.stop_distances(layers.blocks, layers.stops),
        lambda: _load_feed(spark, data_dir, "stop_times", "calendar_dates"),
    )
    return service.service_frequency(layers.blocks, nearby_stops, loaded)


def access_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each block from 0 to 1 on stop density and proximity."""
    score = _Layers(spark, data_dir).score
    return score.select(
        BLOCK_KEY,
        "mb_cat21",
        DENSITY_COL,
        DISTANCE_COL,
        "d_norm",
        "m_norm",
        "access_score",
    )


# Reports


def suburb_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 suburbs with the most industrial and farming blocks."""
    layers = _Layers(spark, data_dir)
    return reports.suburb_concentration(layers.blocks, layers.suburbs)


def densest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the highest stop density."""
    return reports.densest_blocks(_Layers(spark, data_dir).density)


def high_density_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 suburbs by average density of blocks above 10 stops per square kilometre."""
    layers = _Layers(spark, data_dir)
    return reports.high_density_suburbs(layers.density, layers.suburbs)


def mid_density_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suburbs with at least three blocks at 3 to 8 stops per square kilometre."""
    layers = _Layers(spark, data_dir)
    return reports.mid_density_suburbs(layers.density, layers.suburbs)


def low_density_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 suburbs with the most blocks under 2 stops per square kilometre."""
    layers = _Layers(spark, data_dir)
    return reports.low_density_suburbs(layers.density, layers.suburbs)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of blocks within 400 metres of a stop, by polygon and by centroid."""
    layers = _Layers(spark, data_dir)
    return reports.coverage_summary(
        {"shape": layers.by_shape, "centroid": layers.by_centroid}
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 suburbs with the most blocks that have no stop within 400 metres."""
    layers = _Layers(spark, data_dir)
    return reports.coverage_gaps(layers.by_shape, layers.suburbs)


def farthest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks farthest from a bus stop."""
    return reports.farthest_blocks(_Layers(spark, data_dir).nearest)


def isolated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most isolated blocks with their rank and suburb."""
    layers = _Layers(spark, data_dir)
    return reports.isolated_blocks(layers.nearest, layers.suburbs)


def nearest_stop_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocks whose nearest-stop distance is overstated when stops are ranked in degrees."""
    layers = _Layers(spark, data_dir)
    find_nearest = access.prepare_nearest_stop_search(layers.blocks, layers.stops)
    return reports.find_nearest_stop_mismatches(
        *map_concurrently(spark, find_nearest, [DEGREES, METRES])
    )


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median, minimum and maximum distance to the nearest stop."""
    return reports.distance_stats(
        checkpoint_df(_Layers(spark, data_dir).nearest.select(DISTANCE_COL))
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the distance to the nearest stop, by land use."""
    return reports.distance_quantiles(_Layers(spark, data_dir).nearest)


def suburbs_beyond_800m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suburbs that have blocks more than 800 metres from a stop."""
    layers = _Layers(spark, data_dir)
    return reports.suburbs_beyond(layers.nearest, layers.suburbs)


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks in each of five nearest-stop distance bands."""
    return reports.distance_bands(_Layers(spark, data_dir).nearest)


def suburb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 suburbs with the highest average access score."""
    layers = _Layers(spark, data_dir)
    return reports.suburb_scores(layers.score, layers.suburbs)


def top_scored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the highest access score, with their rank and suburb."""
    layers = _Layers(spark, data_dir)
    return reports.top_scored_blocks(layers.score, layers.suburbs)


def council_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stop counts, coverage, median distance and average score by council area."""
    layers = _Layers(spark, data_dir)
    councils = _read_feed_for_audit(spark, data_dir, "lga")["lga"]
    return reports.council_summary(layers.score, layers.by_centroid, councils)


# Planning


def land_use_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus coverage at four walking distances for each land use in the region."""
    layers = _Layers(spark, data_dir)
    return planning.land_use_coverage(layers.region, layers.stops)


def coverage_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks covered by each transport mode, in total and exclusively."""
    layers = _Layers(spark, data_dir, Study(route_types=None))
    return planning.compute_exclusive_coverage(
        layers.blocks, layers.stops_with("vehicle"), ["vehicle"]
    )


def route_sole_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks covered by each bus route, in total and exclusively."""
    layers = _Layers(spark, data_dir)
    return planning.compute_exclusive_coverage(
        layers.blocks, layers.stops_with(*ROUTE_KEY), ROUTE_KEY
    )


def coverage_gap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent uncovered blocks into contiguous service gaps."""
    layers = _Layers(spark, data_dir)
    return planning.cluster_coverage_gaps(
        planning.find_uncovered_blocks(layers.blocks, layers.by_shape)
    )


def new_stop_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten new stop sites, each covering the most remaining uncovered blocks."""
    layers = _Layers(spark, data_dir)
    return planning.select_new_stop_sites(
        planning.find_uncovered_blocks(layers.blocks, layers.by_centroid)
    )


def rides_to_interchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of bus rides from each stop to the main interchange."""
    return planning.rides_to_interchange(
        _Layers(spark, data_dir).stops_with(*ROUTE_KEY)
    )
