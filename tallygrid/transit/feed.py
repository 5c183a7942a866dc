"""Audit and load the GTFS feed and census tables, quarantining invalid rows."""

from collections.abc import Iterable
from dataclasses import replace
from functools import cache, partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from tallygrid.concurrency import map_concurrently, run_concurrently
from tallygrid.functions.sql import literal, is_in
from tallygrid.functions.text import empty_as_null, strip_outer_quotes
from tallygrid.operators import loading, quality
from tallygrid.operators.frames import aggregate, union_with_labels, union_all
from tallygrid.operators.loading import LoadedTables
from tallygrid.operators.repair import update_where
from tallygrid.sources.csv import (
    parse_lines,
    read_csv,
    read_csv_text,
    read_csv_typed,
    read_lines,
)
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import LazyTables, TableFolder, Tables
from tallygrid.transit import tables
from tallygrid.transit.tables import FEED_SPECS, LOAD_SPECS, STOP_TIMES, TRIPS

# Stop time exports write missing values as empty strings and leave stray quotes around distances.
_STOP_TIME_CLEANUP_EXPRS = {
    "stop_sequence": empty_as_null("stop_sequence"),
    "stop_headsign": empty_as_null("stop_headsign"),
    "pickup_type": empty_as_null("pickup_type"),
    "drop_off_type": empty_as_null("drop_off_type"),
    "shape_dist_traveled": empty_as_null(strip_outer_quotes("shape_dist_traveled")),
}


def validate_stop_times(staged: DataFrame, malformed: str = "false") -> DataFrame:
    """Parse and validate string-typed stop times. Times stay strings, as they may exceed 24:00."""
    return loading.parse_text_columns(
        staged, STOP_TIMES, _STOP_TIME_CLEANUP_EXPRS, malformed
    )


def screen_extracts(spark: SparkSession, data_dir: str) -> Tables:
    """Read and validate all eleven tables from a directory of Parquet extracts."""
    extracts = tables.read_extracts(spark, data_dir)
    get_lines = cache(partial(read_lines, spark, data_dir))

    def validate_table(spec: TableSpec) -> DataFrame:
        if spec in tables.LINE_SOURCES:
            return parse_lines(get_lines(), spec)
        if spec is STOP_TIMES:
            return validate_stop_times(extracts[tables.STOP_TIMES_RAW.name])
        return loading.validate_required_columns(extracts[spec.name], spec)

    return LazyTables(
        **{name: partial(validate_table, spec) for name, spec in LOAD_SPECS.items()}
    )


def validate_gtfs_files(spark: SparkSession, feed_dir: str) -> LazyTables:
    """Read and validate the eight feed tables from a directory of ``<table>.txt`` CSV files."""

    def validate_table(spec: TableSpec) -> DataFrame:
        path = f"{feed_dir}/{spec.name}.txt"
        if spec is STOP_TIMES:
            staged = read_csv_text(spark, path, list(spec.columns))
            return validate_stop_times(staged, malformed="malformed_record IS NOT NULL")
        if spec is TRIPS:
            return read_csv_typed(spark, path, spec, tables.TRIPS_FILE_ORDER)
        return read_csv_typed(spark, path, spec)

    return LazyTables(
        **{name: partial(validate_table, spec) for name, spec in FEED_SPECS.items()}
    )


def screen_csv_files(
    spark: SparkSession,
    csv_dir: str,
    census: Iterable[str] = tuple(tables.CENSUS_SPECS),
) -> Tables:
    """Return the :func:`validate_gtfs_files` tables plus ``census`` tables from ``<table>.csv``."""
    readers = {
        name: partial(read_csv_typed, spark, f"{csv_dir}/{name}.csv", LOAD_SPECS[name])
        for name in census
    }
    return validate_gtfs_files(spark, csv_dir) | LazyTables(**readers)


def load_trips_file(path: str, folder: TableFolder) -> DataFrame:
    """Load a trips file in the feed's column order without cleaning, and return the written table.

    Rows with missing IDs are kept for the audits to report, but a malformed record fails the load.
    """
    spec = replace(TRIPS, required=())
    trips = read_csv(folder.spark, path, spec, tables.TRIPS_FILE_ORDER)
    return folder.write(spec.name, trips)


def load_tables_lazily(screened: Tables, folder: TableFolder) -> LazyTables:
    """Load each table and its parents on first access, enforcing primary and foreign keys.

    Foreign keys are checked against the written parent table, so rejections cascade to child rows.
    """

    def load_table(spec: TableSpec) -> DataFrame:
        key_validated, *_ = run_concurrently(
            folder.spark,
            lambda: loading.validate_unique_key(screened[spec.name], spec),
            *(partial(getitem, loaded, parent) for parent in spec.links.values()),
        )
        return LoadedTables(folder).load(
            spec.name, loading.validate_foreign_keys(key_validated, spec, loaded)
        )

    loaded = LazyTables(
        **{name: partial(load_table, LOAD_SPECS[name]) for name in screened}
    )
    return loaded


def load_tables(screened: Tables, folder: TableFolder) -> DataFrame:
    """Load all validated tables concurrently and return row counts per table."""
    loaded = load_tables_lazily(screened, folder)
    map_concurrently(folder.spark, partial(getitem, loaded), screened)

    is_invalid = is_in("reason", loading.INVALID_REASONS)
    is_key_violation = is_in("reason", loading.KEY_REASONS)
    count_exprs = {
        "rows_in": "row_count",
        "rejected_invalid": f"if({is_invalid}, row_count, 0)",
        "rejected_key": f"if({is_key_violation}, row_count, 0)",
        "rejected_link": f"if(NOT ({is_invalid} OR {is_key_violation}), row_count, 0)",
        "rows_loaded": "reason IS NULL",
    }
    return quality.compute_control_counts(
        folder.spark, [(name, folder[name], count_exprs) for name in loaded]
    )


def load_csv_folder(csv_dir: str, folder: TableFolder) -> DataFrame:
    """Load the feed and the two area lookups from CSV files, and return control totals per table.

    A record that is dropped, merged or split at a line break shows up in the number of records
    read, the number of loaded multiline labels, or the total label length.
    """
    validated = screen_csv_files(
        folder.spark, csv_dir, [tables.COUNCILS.name, tables.SUBURBS.name]
    )
    map_concurrently(
        folder.spark, partial(getitem, load_tables_lazily(validated, folder)), validated
    )

    def build_count_exprs(name: str) -> dict[str, str]:
        label_expr = f"if(reason IS NULL, coalesce({tables.LABEL_COLUMNS.get(name, 'NULL')}, ''), '')"
        return {
            "records_read": "row_count",
            "rows_loaded": "reason IS NULL",
            "multiline_rows": rf"contains({label_expr}, '\n')",
            "label_chars": f"length({label_expr})",
        }

    return quality.compute_control_counts(
        folder.spark,
        [(name, folder[name], build_count_exprs(name)) for name in validated],
    )


def count_rejection_reasons(folder: TableFolder) -> DataFrame:
    """Count the rows quarantined by :func:`load_tables`, by table and rejection reason."""
    loaded = LoadedTables(folder)
    rejections_by_table = {
        name: loaded.quarantine(name).select("reason", "row_count") for name in loaded
    }
    rejections = union_with_labels(rejections_by_table, "table_name")
    return aggregate(rejections, ["table_name", "reason"], row_count="sum(row_count)")


def key_violations(feed: Tables) -> DataFrame:
    """Return duplicate or null primary keys in the feed's seven keyed tables, cast to strings."""
    violations = {}
    for spec in FEED_SPECS.values():
        if spec.key:
            first_key_col, second_key_col = (*spec.key, "NULL")[:2]
            violations[spec.name] = quality.check_primary_key(
                feed[spec.name], spec.key
            ).selectExpr(
                f"string({first_key_col}) AS key_1",
                f"string({second_key_col}) AS key_2",
                "row_count",
                "distinct_rows",
            )
    return union_with_labels(violations, "table_name")


def find_orphan_keys(feed: Tables) -> DataFrame:
    """Return orphaned values for each of the feed's five foreign keys, without cascading."""
    return union_all(
        quality.check_foreign_key(feed[spec.name], feed[parent], column).selectExpr(
            f"{literal(spec.name)} AS child_table",
            f"{literal(column)} AS child_column",
            "*",
        )
        for spec in FEED_SPECS.values()
        for column, parent in spec.links.items()
    )


def count_required_nulls(feed: Tables) -> DataFrame:
    """Count missing values in required columns of raw routes, stops, trips and staged stop times."""
    audited_tables = {name: feed[name] for name in ("routes", "stops", "trips")}
    audited_tables["stop_times"] = update_where(
        feed["stop_times"], "stop_sequence = ''", {"stop_sequence": "NULL"}
    )
    null_counts = {
        name: quality.count_nulls(df, FEED_SPECS[name].required)
        for name, df in audited_tables.items()
    }
    return union_with_labels(null_counts, "table_name")


def area_allocations(councils: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Union the block-to-council and block-to-suburb mappings, labelled by ``area_kind``."""

    def select_area_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "mb_code_2021",
            f"{prefix}_code_2021 AS area_code",
            f"{prefix}_name_2021 AS area_name",
            "state_code_2021",
            "state_name_2021",
            "area_albers_sqkm",
        )

    areas_by_kind = {
        "council": select_area_columns(councils, "lga"),
        "suburb": select_area_columns(suburbs, "sal"),
    }
    return union_with_labels(areas_by_kind, "area_kind")
