"""Schemas and constraints for the eight GTFS feed tables and the three census tables."""

from functools import partial

from pyspark.sql import SparkSession

from tallygrid.sources.specs import TableSpec, index_by_name
from tallygrid.sources.tables import LazyTables, read_input

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _make_allocation_spec(name: str, area_prefix: str) -> TableSpec:
    """Build the spec for a census allocation file that maps blocks to areas of one type."""
    columns = {
        **_string_columns(
            "mb_code_2021", f"{area_prefix}_code_2021", f"{area_prefix}_name_2021"
        ),
        **_string_columns(
            "state_code_2021", "state_name_2021", "aus_code_2021", "aus_name_2021"
        ),
        "area_albers_sqkm": "double",
        "asgs_loci_uri_2021": "string",
    }
    return TableSpec(name, columns)


AGENCY = TableSpec(
    "agency",
    _string_columns(
        "agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang"
    ),
    key=("agency_id",),
    required=("agency_id", "agency_name", "agency_url", "agency_timezone"),
)
CALENDAR = TableSpec(
    "calendar",
    {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "int"),
        "start_date": "date",
        "end_date": "date",
    },
    key=("service_id",),
    required=("service_id", *WEEKDAYS, "start_date", "end_date"),
)
CALENDAR_DATES = TableSpec(
    "calendar_dates",
    {"service_id": "string", "date": "date", "exception_type": "int"},
    key=("service_id", "date"),
    required=("service_id", "date", "exception_type"),
    links={"service_id": "calendar"},
)
ROUTES = TableSpec(
    "routes",
    {
        **_string_columns(
            "route_id", "agency_id", "route_short_name", "route_long_name"
        ),
        "route_type": "int",
        **_string_columns("route_color", "route_text_color"),
    },
    key=("route_id",),
    required=("route_id", "route_type"),
    links={"agency_id": "agency"},
)
SHAPES = TableSpec(
    "shapes",
    {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "int",
        "shape_dist_traveled": "double",
    },
    key=("shape_id", "shape_pt_sequence"),
    required=("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
)
STOPS = TableSpec(
    "stops",
    {
        **_string_columns("stop_id", "stop_name"),
        "stop_lat": "double",
        "stop_lon": "double",
    },
    required=("stop_id", "stop_name", "stop_lat", "stop_lon"),
)
TRIPS = TableSpec(
    "trips",
    {
        **_string_columns("trip_id", "route_id", "service_id", "trip_headsign"),
        "direction_id": "int",
        "shape_id": "string",
    },
    key=("trip_id",),
    required=("trip_id", "route_id", "service_id"),
    links={"route_id": "routes", "service_id": "calendar"},
)
STOP_TIMES = TableSpec(
    "stop_times",
    {
        **_string_columns("trip_id", "arrival_time", "departure_time", "stop_id"),
        "stop_sequence": "int",
        "stop_headsign": "string",
        "pickup_type": "int",
        "drop_off_type": "int",
        "shape_dist_traveled": "double",
    },
    key=("trip_id", "stop_sequence"),
    required=("trip_id", "stop_id", "stop_sequence"),
    links={"trip_id": "trips"},
)
STOP_TIMES_RAW = TableSpec("stop_times_raw", _string_columns(*STOP_TIMES.columns))

COUNCILS = _make_allocation_spec("lga", "lga")
SUBURBS = _make_allocation_spec("block_suburbs", "sal")
BLOCKS = TableSpec(
    "mesh_blocks",
    {
        **_string_columns("mb_code21", "mb_cat21", "gcc_name21"),
        "areasqkm21": "double",
        "geom_wkt": "string",
    },
)

# Column order in the feed's trips file.
TRIPS_FILE_ORDER = (
    "route_id",
    "service_id",
    "trip_id",
    "shape_id",
    "trip_headsign",
    "direction_id",
)

# The free-text column of each table that has one.
LABEL_COLUMNS = {
    "agency": "agency_name",
    "routes": "route_long_name",
    "stops": "stop_name",
    "trips": "trip_headsign",
    "stop_times": "stop_headsign",
    "lga": "lga_name_2021",
    "block_suburbs": "sal_name_2021",
}

# Listed in dependency order: parent tables precede the tables that reference them.
FEED_SPECS = index_by_name(
    AGENCY, CALENDAR, SHAPES, STOPS, CALENDAR_DATES, ROUTES, TRIPS, STOP_TIMES
)
CENSUS_SPECS = index_by_name(COUNCILS, SUBURBS, BLOCKS)
LOAD_SPECS = FEED_SPECS | CENSUS_SPECS

LINE_SOURCES = (AGENCY, CALENDAR, CALENDAR_DATES, SHAPES, COUNCILS)
PARQUET_SOURCES = (ROUTES, TRIPS, STOPS, STOP_TIMES_RAW, BLOCKS, SUBURBS)


def read_extracts(spark: SparkSession, data_dir: str) -> LazyTables:
    """Lazily read the six Parquet sources without validation, keyed by source name."""
    return LazyTables(
        **{
            s.name: partial(read_input, spark, data_dir, s.name, s.ddl())
            for s in PARQUET_SOURCES
        }
    )


def read_unvalidated_feed(spark: SparkSession, data_dir: str) -> LazyTables:
    """Expose the raw extracts under the loaded table names, for analysis without running a load."""
    extracts = read_extracts(spark, data_dir)
    return extracts | LazyTables(stop_times=lambda: extracts[STOP_TIMES_RAW.name])
