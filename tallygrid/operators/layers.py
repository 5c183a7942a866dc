"""Point and polygon layers, the inputs to the spatial joins.

A *point layer* has the columns ``lon`` and ``lat``. A *polygon layer* has ``geom`` (see
:mod:`tallygrid.functions.geometry`) and its bounding box. These columns are null for rows without
a valid geometry; such rows stay in the layer but never match in a join.
"""

from pyspark.sql import DataFrame

from tallygrid.functions import geometry, wkt
from tallygrid.functions.sql import case_when
from tallygrid.operators.frames import extend, unpack

BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# EPSG codes of two datums that agree to within about two metres.
WGS84 = 4326
GDA2020 = 7844


def get_bounds_columns(layer: DataFrame) -> tuple[str, str, str, str]:
    """Return the west, south, east and north column names for a point or polygon layer."""
    return BOUNDS_COLUMNS if "geom" in layer.columns else ("lon", "lat", "lon", "lat")


def make_points(
    df: DataFrame,
    lon_col: str,
    lat_col: str,
    source_srid: int = WGS84,
    srid: int = GDA2020,
) -> DataFrame:
    """Add ``lon``, ``lat`` and ``srid`` columns, null where the coordinates are out of range.

    Converting between WGS84 and GDA2020 leaves coordinates unchanged; other transformations are
    not supported.
    """
    if source_srid != srid and {source_srid, srid} != {WGS84, GDA2020}:
        raise ValueError(f"cannot move points from SRID {source_srid} to {srid}")
    is_valid = geometry.is_valid_coordinate(lon_col, lat_col)
    columns = {"lon": lon_col, "lat": lat_col, "srid": srid}
    return extend(
        df,
        **{name: f"if({is_valid}, {value}, NULL)" for name, value in columns.items()},
    )


def make_polygons(df: DataFrame, wkt_col: str = "geom_wkt") -> DataFrame:
    """Replace a WKT column with the parsed polygon and a ``status``: ok, missing or unreadable.

    A DataFrame that is already a polygon layer is returned unchanged.
    """
    if "geom" in df.columns:
        return df
    status_conditions = {"ok": "geom IS NOT NULL", "missing": wkt.is_empty_wkt(wkt_col)}
    status = case_when(status_conditions, otherwise="unreadable")
    other_columns = [name for name in df.columns if name != wkt_col]
    parsed = unpack(df, wkt.parse_boundary(wkt_col))
    return parsed.selectExpr(
        *other_columns, f"{status} AS status", "geom", *BOUNDS_COLUMNS
    )


def describe_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return each polygon's status, part, hole and stored vertex counts, and bounding box."""
    return polygons.selectExpr(
        key,
        "status",
        "array_size(geom) AS part_count",
        "array_size(flatten(geom)) - array_size(geom) AS hole_count",
        "int(array_size(flatten(flatten(geom))) DIV 2) AS vertex_count",
        *BOUNDS_COLUMNS,
    )


def centroids(polygons: DataFrame, *columns: str) -> DataFrame:
    """Return a point layer of polygon centroids, keeping the given columns."""
    return unpack(
        polygons.select(*columns, "geom"), geometry.centre_of_area("geom")
    ).drop("geom")


def points_to_polygons(points: DataFrame, key: str) -> DataFrame:
    """Convert each point to a degenerate polygon, for operators that require a polygon layer."""
    ring = f"array({', '.join(['lon, lat'] * 4)})"
    bounds = (
        f"{axis} AS {name}"
        for axis, name in zip(["lon", "lat"] * 2, BOUNDS_COLUMNS, strict=True)
    )
    valid_points = points.filter("lon IS NOT NULL AND lat IS NOT NULL")
    return valid_points.selectExpr(key, f"array(array({ring})) AS geom", *bounds)


def extract_vertices(polygons: DataFrame, key: str) -> DataFrame:
    """Return a point layer of all ring vertices, each with its polygon's key."""
    rings = polygons.selectExpr(key, "explode(flatten(geom)) AS ring")
    indexed = extend(rings, i="explode(sequence(2, size(ring) - 2, 2))")
    return indexed.selectExpr(key, "ring[i] AS lon", "ring[i + 1] AS lat")
