"""The transit run: the loaded feed, then the region's stops, then access measures and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.grid import partition_by_location
from tallygrid.operators.layers import make_polygons
from tallygrid.operators.loading import LoadedTables
from tallygrid.operators.quality import table_row_counts
from tallygrid.plans.stages import Stage, run_stages
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.sources.tables import LazyTables, Reader, TableFolder, Tables
from tallygrid.transit import access, reports
from tallygrid.transit.feed import load_tables, screen_extracts
from tallygrid.transit.stops import (
    BLOCK_KEY,
    DEFAULT_STUDY,
    Study,
    clip_stops_to_blocks,
    routes_by_stop,
    get_served_stops,
)
from tallygrid.transit.tables import LOAD_SPECS

REGION_TABLES = ("blocks", "stops", "clip_counts")
ACCESS_TABLES = (
    "density",
    "coverage_by_shape",
    "coverage_by_centroid",
    "nearest",
    "score",
)


def run_transit(
    spark: SparkSession,
    source: str,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
    stop_after: str | None = None,
    resume: bool = True,
    read: Reader = screen_extracts,
) -> TableFolder:
    """Fill the subfolders ``feed``, ``region`` and ``access``, each from those before it.

    The study sees only the rows that the load accepted. See
    :func:`tallygrid.plans.stages.run_stages` for ``stop_after`` and ``resume``.

    Args:
        read: Screens the eleven raw tables at ``source``. By default that is a folder of extracts;
            with :func:`tallygrid.transit.feed.screen_csv_files` it is a folder of CSV files.
    """
    output = TableFolder(spark, output_dir)
    feed = LoadedTables(output.subfolder("feed"))
    region = output.subfolder("region")

    def analyse(folder: TableFolder) -> DataFrame:
        suburbs = feed["block_suburbs"]
        return publish_access(region["blocks"], region["stops"], suburbs, folder, study)

    stages = [
        Stage("feed", LOAD_SPECS, partial(load_tables, read(spark, source))),
        Stage("region", REGION_TABLES, partial(publish_region, feed, study=study)),
        Stage("access", ACCESS_TABLES, analyse),
    ]
    run_stages(stages, output, (read.__name__, source, study), stop_after, resume)
    return output


def publish_region(
    feed: Tables, folder: TableFolder, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the region's blocks, the stops in them and the clip's row counts; return the stops.

    Both layers are stored by position, so that a part of the map can be read alone.
    """
    polygons = make_polygons(study.region_blocks(feed["mesh_blocks"]))
    blocks = folder.write("blocks", partition_by_location(polygons))
    # The layer and its counts share the routes, so that the timetable is reduced only once.
    routes = checkpoint_df(routes_by_stop(feed, study.route_types))
    clipped = clip_stops_to_blocks(feed, blocks, study.route_types, routes)
    stops = folder.write("stops", partition_by_location(clipped))
    counted = {
        "before_clip": get_served_stops(feed, study.route_types, routes),
        "after_clip": stops,
    }
    folder.write("clip_counts", table_row_counts(folder.spark, counted))
    return stops


def publish_layers(
    feed: Tables, output: TableFolder, study: Study = DEFAULT_STUDY
) -> None:
    """Fill ``region`` and ``access`` as a run does, but from any feed and without reports."""
    region = output.subfolder("region")
    stops = publish_region(feed, region, study)
    suburbs = feed["block_suburbs"]
    publish_measures(
        region["blocks"], stops, suburbs, output.subfolder("access"), study
    )


def publish_measures(
    blocks: DataFrame,
    stops: DataFrame,
    suburbs: DataFrame,
    folder: TableFolder,
    study: Study = DEFAULT_STUDY,
) -> None:
    """Write the ``ACCESS_TABLES``, and the suburbs so that the folder can answer questions alone.

    The density, nearest and score tables keep the boundaries, and the last is stored by position,
    ready for mapping.
    """
    studied = make_polygons(study.studied_blocks(blocks))
    density = folder.write("density", access.stop_density(studied, stops))
    folder.write_all(
        LazyTables(
            block_suburbs=lambda: suburbs,
            coverage_by_shape=lambda: access.coverage_by_shape(
                density, stops, study.radius_m, counted=True
            ),
            coverage_by_centroid=lambda: access.coverage_by_centroid(
                density, stops, study.radius_m
            ),
            nearest=lambda: access.with_nearest_distance(
                density, density, stops, counted=True
            ),
        )
    )
    folder.write("score", partition_by_location(access.with_score(folder["nearest"])))


def publish_access(
    blocks: DataFrame,
    stops: DataFrame,
    suburbs: DataFrame,
    folder: TableFolder,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the access measures and, under ``reports``, their reports; return the overview."""
    publish_measures(blocks, stops, suburbs, folder, study)
    density, by_shape, by_centroid, nearest, score = (
        folder[name] for name in ACCESS_TABLES
    )
    # Most reports join the suburbs, so the list is narrowed to the studied blocks once for all.
    studied = density.selectExpr(f"{BLOCK_KEY} AS mb_code_2021").hint("merge")
    names = suburbs.select("mb_code_2021", "sal_name_2021")
    suburbs = checkpoint_df(names.join(studied, "mb_code_2021", "left_semi"))
    suite = LazyTables(
        suburb_concentration=lambda: reports.suburb_concentration(density, suburbs),
        densest_blocks=lambda: reports.densest_blocks(density),
        high_density_suburbs=lambda: reports.high_density_suburbs(density, suburbs),
        mid_density_suburbs=lambda: reports.mid_density_suburbs(density, suburbs),
        low_density_suburbs=lambda: reports.low_density_suburbs(density, suburbs),
        coverage_summary=lambda: reports.coverage_summary(
            {"shape": by_shape, "centroid": by_centroid}, study.radius_m
        ),
        coverage_gaps=lambda: reports.coverage_gaps(by_shape, suburbs),
        farthest_blocks=lambda: reports.farthest_blocks(nearest),
        isolated_blocks=lambda: reports.isolated_blocks(nearest, suburbs),
        distance_stats=lambda: reports.distance_stats(nearest),
        suburbs_beyond_800m=lambda: reports.suburbs_beyond(nearest, suburbs),
        distance_bands=lambda: reports.distance_bands(nearest),
        suburb_scores=lambda: reports.suburb_scores(score, suburbs),
        top_scored_blocks=lambda: reports.top_scored_blocks(score, suburbs),
    )
    folder.subfolder("reports").write_all(suite)
    return reports.block_overview(score, by_shape, by_centroid, suburbs)
