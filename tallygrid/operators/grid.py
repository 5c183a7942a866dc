"""Square grid indexing, used to run spatial joins as equi-joins and to cluster stored layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.functions.sql import literal
from tallygrid.operators.frames import extend
from tallygrid.operators.joins import (
    fits_in_broadcast,
    checkpoint_if_large,
    salted_join,
)
from tallygrid.operators.layers import BOUNDS_COLUMNS, get_bounds_columns
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates
from tallygrid.sources.sizes import estimate_size_bytes

# About 3 km, 55 km and 900 km. Each box uses the finest grid on which it spans at most 16 cells.
CELL_SIZES = (1 / 32, 1 / 2, 8.0)
MAX_CELL_SPAN = 16

_Z_ORDER_BITS = 20

# Z-order cell size and approximate output file size for layers partitioned by location.
_Z_ORDER_CELL_SIZE = 1 / 1024
_TARGET_FILE_BYTES = 64 << 20
_MIN_FILES = 8


def box_join(
    boxes: DataFrame,
    points: DataFrame,
    bounds: Sequence[str] = BOUNDS_COLUMNS,
    cell_sizes: Sequence[float] = CELL_SIZES,
) -> DataFrame:
    """Join each bounding box to the points it contains, including points on its edges.

    The inputs must not share column names. Each box is exploded to the cells it intersects at the
    grid level for its size, and each point to one cell per level, so a pair matches exactly once.
    Small point sets are broadcast. Otherwise, points are exploded only to the levels in use, both
    sides are shuffled by cell, and skewed cells are salted.

    Args:
        bounds: The west, south, east and north columns of the boxes.
        cell_sizes: Cell sizes in degrees, ascending. They affect performance only, not the result.
    """
    points = checkpoint_if_large(points)
    west, south, east, north = bounds
    size_expr = f"array({', '.join(map(literal, map(float, cell_sizes)))})[_level]"
    extent = f"greatest({east} - {west}, {north} - {south})"
    level_expr = " + ".join(
        ["0", *(f"int({extent} > {MAX_CELL_SPAN * s}D)" for s in cell_sizes[:-1])]
    )

    def build_cell_key(x: str, y: str) -> str:
        return f"(shiftleft({x}, 28) + {y}) * {len(cell_sizes)} + _level AS _cell"

    boxes_with_level = extend(boxes, _level=level_expr)
    levels = list(range(len(cell_sizes)))
    can_broadcast = fits_in_broadcast(points, copies=len(levels))
    if not can_broadcast and len(levels) > 1:
        boxes_with_level, (levels,) = checkpoint_with_aggregates(
            boxes_with_level, "collect_set(_level)"
        )
    boxes_by_cell = _explode_to_cells(
        boxes_with_level, bounds, size_expr, "_x", "_y"
    ).selectExpr(*boxes.columns, build_cell_key("_x", "_y"))
    points_by_level = extend(
        points, _level=f"explode(array({', '.join(map(str, levels or [0]))}))"
    )
    points_by_cell = points_by_level.selectExpr(
        *points.columns,
        build_cell_key(f"floor(lon / {size_expr})", f"floor(lat / {size_expr})"),
    )
    if can_broadcast:
        pairs = points_by_cell.hint("broadcast").join(boxes_by_cell, "_cell")
    else:
        # Spark's size estimate ignores the explode, so stop it from broadcasting the boxes.
        pairs = salted_join(points_by_cell, boxes_by_cell.hint("merge"), ["_cell"])
    within_bounds = f"lon BETWEEN {west} AND {east} AND lat BETWEEN {south} AND {north}"
    return pairs.filter(within_bounds).drop("_cell")


def _explode_to_cells(
    boxes: DataFrame, bounds: Sequence[str], size_expr: str, x_col: str, y_col: str
) -> DataFrame:
    """Explode each box to one row per cell it intersects. Null boxes produce no rows."""
    west, south, east, north = (f"floor({bound} / {size_expr})" for bound in bounds)
    exploded_x = extend(boxes, **{x_col: f"explode(sequence({west}, {east}))"})
    return extend(exploded_x, **{y_col: f"explode(sequence({south}, {north}))"})


def index_layer_by_grid(layer: DataFrame, cell_size: float) -> DataFrame:
    """Index a point or polygon layer by ``cell_x`` and ``cell_y``, and sort it for writing.

    Each polygon is replicated to every cell in its bounding box. Rows are Z-ordered so that each
    file holds nearby cells, and filters on cells can skip other files using Parquet statistics.
    Sorting samples its input first, so checkpoint layers that are expensive to compute.
    """
    indexed = _explode_to_cells(
        layer, get_bounds_columns(layer), literal(float(cell_size)), "_x", "_y"
    ).selectExpr(
        "int(_x) AS cell_x",
        "int(_y) AS cell_y",
        *layer.columns,
        f"{_z_order_key('_x', '_y')} AS _curve",
        "spark_partition_id() AS _origin",
    )
    # The secondary sort key lets a skewed cell span multiple files.
    return indexed.orderBy("_curve", "_origin").drop("_curve", "_origin")


def read_area(
    indexed_layer: DataFrame, cell_size: float, bbox: Sequence[float]
) -> DataFrame:
    """Filter :func:`index_layer_by_grid` output to cells in a (west, south, east, north) box."""
    west, south, east, north = (
        f"floor({literal(bound / cell_size)})" for bound in bbox
    )
    return indexed_layer.filter(
        f"cell_x BETWEEN {west} AND {east} AND cell_y BETWEEN {south} AND {north}"
    )


def partition_by_location(layer: DataFrame) -> DataFrame:
    """Range-partition a point or polygon layer in Z-order, without replicating rows.

    Each file holds nearby rows, so filters on coordinates or bounding boxes can skip distant files
    using Parquet statistics.
    """
    west, south, east, north = get_bounds_columns(layer)
    x, y = (
        f"floor(({a} + {b}) / {2 * _Z_ORDER_CELL_SIZE}D)"
        for a, b in ((west, east), (south, north))
    )
    indexed = checkpoint_df(
        extend(layer, _curve=_z_order_key(x, y), _origin="spark_partition_id()")
    )
    partitioned = indexed.repartitionByRange(
        _MIN_FILES + estimate_size_bytes(indexed) // _TARGET_FILE_BYTES,
        "_curve",
        "_origin",
    )
    return partitioned.sortWithinPartitions("_curve").drop("_curve", "_origin")


def _z_order_key(x: str, y: str) -> str:
    """Build SQL that interleaves the bits of two cell indices into a Morton code.

    Parsing a binary string as base 4 inserts a zero bit between its digits.
    """
    offset = 1 << (_Z_ORDER_BITS - 1)
    bit_strings = (f"bin(pmod({v} + {offset}, {2 * offset}))" for v in (x, y))
    spread_x, spread_y = (f"bigint(conv({bits}, 4, 10))" for bits in bit_strings)
    return f"{spread_x} + 2 * {spread_y}"
