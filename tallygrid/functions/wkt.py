"""WKT utilities for formatting points and lines and parsing polygons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.functions.geometry import GEOMETRY_TYPE, RingArrays
from tallygrid.functions.kernels import arrow_kernel, build_nullable_struct
from tallygrid.functions.sql import literal

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?"
_POINT = rf"\s*{_NUMBER}\s+{_NUMBER}\s*"
_RING = rf"\s*\({_POINT}(?:,{_POINT}){{3,}}\)\s*"
_POLYGON = rf"\s*\({_RING}(?:,{_RING})*\)\s*"
_BOUNDARY = (
    rf"(?i)\s*(?:polygon{_POLYGON}|multipolygon\s*\({_POLYGON}(?:,{_POLYGON})*\)\s*)"
)

# WKT geometry type keywords.
_GEOMETRY_TYPES = (
    "(?:multi)?(?:point|linestring|polygon)|geometrycollection|circularstring|compoundcurve"
    "|curvepolygon|multicurve|multisurface|polyhedralsurface|tin|triangle"
)
_EMPTY = rf"(?i)\s*(?:(?:(?:{_GEOMETRY_TYPES})(?:\s*(?:zm|z|m))?\s+)?empty\s*)?"

_RING_STRIP_CHARS = "MULTIPOLYGONmultipolygon() \t\n\f\r"


def point_wkt(lon: str, lat: str) -> str:
    """Return SQL that formats ``POINT(lon lat)``, or null if either coordinate is null.

    Coordinates are rounded to nine decimal places, without exponents or trailing zeros.
    """
    return f"concat('POINT(', {_format_coordinates(lon, lat)}, ')')"


def line_wkt(points: str) -> str:
    """Return SQL that formats an array of ``lon``/``lat`` structs as a WKT ``LINESTRING``."""
    formatted_points = (
        f"transform({points}, p -> {_format_coordinates('p.lon', 'p.lat')})"
    )
    return f"concat('LINESTRING(', array_join({formatted_points}, ','), ')')"


def _format_coordinates(lon: str, lat: str) -> str:
    x, y = (
        f"format_number(cast({v} AS decimal(12,9)), '0.#########')" for v in (lon, lat)
    )
    return f"concat({x}, ' ', {y})"


def is_empty_wkt(text: str) -> str:
    """Return a SQL predicate that is true if the text is null, blank or an EMPTY geometry."""
    anchored_pattern = literal(rf"\A{_EMPTY}\z")
    return f"({text} IS NULL OR {text} RLIKE {anchored_pattern})"


@arrow_kernel(
    f"geom {GEOMETRY_TYPE}, min_lon double, min_lat double, max_lon double, max_lat double"
)
def parse_boundary(texts: pa.Array) -> pa.Array:
    """Parse 2D POLYGON or MULTIPOLYGON WKT into a geometry and its bounding box.

    The result is null unless every ring is closed, has at least four points and lies within the
    valid longitude and latitude ranges.
    """
    well_formed = pc.match_substring_regex(texts, rf"\A{_BOUNDARY}\z").fill_null(False)
    polygon_texts = pc.split_pattern_regex(texts.filter(well_formed), r"\)\s*\)\s*,")
    ring_texts = pc.split_pattern_regex(polygon_texts.values, r"\)\s*,")
    coord_texts = pc.replace_substring(
        pc.ascii_trim(ring_texts.values, _RING_STRIP_CHARS), ",", " "
    )
    geom = pc.ascii_split_whitespace(coord_texts).cast(pa.list_(pa.float64()))
    for level in (ring_texts, polygon_texts):
        geom = pa.ListArray.from_arrays(level.offsets, geom)

    rings = RingArrays(geom)
    bbox = {
        f"{bound}_{axis}": ufunc.reduceat(values, rings.row_start)
        for bound, ufunc in (("min", np.minimum), ("max", np.maximum))
        for axis, values in (("lon", rings.x), ("lat", rings.y))
    }
    invalid_points = (abs(rings.x) > 180) | (abs(rings.y) > 90)
    for values in (rings.x, rings.y):
        invalid_points[rings.start] |= values[rings.start] != values[rings.end]
    is_valid = ~np.logical_or.reduceat(invalid_points, rings.row_start)

    not_null = well_formed.to_numpy(zero_copy_only=False)
    not_null[not_null.copy()] = is_valid
    return build_nullable_struct(
        not_null,
        geom=geom.filter(is_valid),
        **{k: v[is_valid] for k, v in bbox.items()},
    )
