"""Exact nearest-neighbour join from polygons to points, with no distance limit.

An expanding-radius search can pair a remote polygon with every point in a city. This join instead
traverses a tree of non-empty grid cells for all polygon bounding boxes at once, with one equi-join
per level, using branch and bound (Roussopoulos, Kelley and Vincent, "Nearest Neighbor Queries",
1995). A representative point in each cell gives an upper bound on the distance, and cells beyond
that bound are pruned. Each polygon therefore visits only a few cells per level, however remote it
is, and its geometry is joined only for the final candidates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallygrid.concurrency import run_concurrently
from tallygrid.functions.geometry import distance_to
from tallygrid.functions.metrics import METRES, DistanceMetric
from tallygrid.functions.sql import literal
from tallygrid.operators.frames import aggregate, extend, unpack
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates
from tallygrid.sources.sizes import repartition_for_compute

LEAF_SIZE = 1 / 512
MAX_POINTS_PER_LEAF = 64

# Each cell has at most 8 x 8 children, which bounds the size of a tree row's `children` array.
_BITS_PER_LEVEL = 3
# A cell's x and y indices must fit in one 64-bit key.
_MAX_DEPTH = 10

# Polygon bounding box columns: centre, half-width, half-height and local longitude scale factor.
_BOX = ("_x", "_y", "_rx", "_ry", "_weight")


def nearest_points(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    point_id: str,
    rank_by: DistanceMetric = METRES,
    leaf_size: float = LEAF_SIZE,
) -> DataFrame:
    """Return the nearest ``point_id`` per polygon ``key``, with its ``metres`` and ``degrees``.

    A point inside the polygon has distance 0. Ties are broken by smallest ID, then by distance in
    metres. Polygons without a geometry are omitted, and the result is empty if there are no points.

    Args:
        rank_by: The distance metric used to choose the nearest point.
        leaf_size: The finest cell size in degrees. It affects performance only, not the result.
    """
    return prepare_nearest_search(points, polygons, key, point_id, leaf_size)(rank_by)


def prepare_nearest_search(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    point_id: str,
    leaf_size: float = LEAF_SIZE,
) -> Callable[[DistanceMetric], DataFrame]:
    """Prepare both layers once, and return :func:`nearest_points` as a function of the metric."""
    shapes, tree = run_concurrently(
        points.sparkSession,
        lambda: checkpoint_df(_add_bounding_box(polygons, key)),
        lambda: _build_search_tree(points, point_id, leaf_size),
    )
    return partial(_search_tree, shapes, tree, key, point_id)


def _search_tree(
    shapes: DataFrame, tree: "_Tree", key: str, point_id: str, rank_by: DistanceMetric
) -> DataFrame:
    def compute_distances(candidates: DataFrame) -> DataFrame:
        pairs = candidates.join(shapes.select(key, "geom").hint("merge"), key)
        return unpack(pairs, distance_to("geom", "lon", "lat"))

    root_children = tree.branches.filter("level = 1").select("children").scalar()
    lon_weight = rank_by.lon_weight("_y - _ry")
    boxes = repartition_for_compute(
        extend(shapes.drop("geom"), _weight=lon_weight, _bound="double('inf')"), key
    )
    frontier = _descend_tree(boxes.withColumn("children", root_children), key, rank_by)
    branches = broadcast_if_small(tree.branches)
    for level in range(2, tree.grid.depth + 1):
        visited_cells = frontier.join(branches.filter(f"level = {level}"), "_cell")
        frontier = _descend_tree(visited_cells, key, rank_by)

    # Bounding boxes cannot distinguish cells much smaller than the polygon, so dense leaves are
    # subdivided and pruned by exact distance.
    grid = tree.grid
    max_leaf_points = tree.fullest_leaf
    while max_leaf_points > MAX_POINTS_PER_LEAF and grid.depth < _MAX_DEPTH:
        grid = grid.deeper()
        cells, (max_leaf_points,) = checkpoint_with_aggregates(
            _aggregate_child_cells(tree.places, grid, grid.depth), "max(n)"
        )
        representatives = broadcast_if_small(extend(cells, lon="west", lat="west_lat"))
        frontier = _prune_by_exact_distance(
            compute_distances(frontier.join(representatives, "_cell")), key, rank_by
        )

    leaves = broadcast_if_small(extend(tree.places, _cell=grid.cell(grid.depth)))
    within_bound = f"{_gap('lon', 'lat', 'lon', 'lat')} <= _bound"
    candidates = (
        frontier.join(leaves, "_cell")
        .filter(within_bound)
        .select(key, "_id", "lon", "lat")
    )
    min_distance = f"min({rank_by.value}) OVER (PARTITION BY {key})"
    with_min_distance = extend(
        compute_distances(candidates).drop("geom"), _least=min_distance
    )
    ties = with_min_distance.filter(
        f"{rank_by.value} <= _least + {rank_by.resolution}D"
    )
    nearest = aggregate(ties, [key], best="min(struct(_id, metres, degrees))")
    return nearest.selectExpr(
        key, f"best._id AS {point_id}", "best.metres", "best.degrees"
    )


@dataclass(frozen=True)
class _NestedGrid:
    """A hierarchical grid with its origin at (``west``, ``south``).

    Level 0 is a single root cell, and level ``depth`` contains the leaves.
    """

    west: float
    south: float
    leaf_size: float
    depth: int

    def cell(self, level: int | str) -> str:
        """Build SQL for a point's cell key at the given level."""
        shift = f"({self.depth} - ({level})) * {_BITS_PER_LEVEL}"
        x, y = (
            f"shiftright(floor(({axis} - {literal(origin)}) / {literal(self.leaf_size)}), {shift})"
            for axis, origin in (("lon", self.west), ("lat", self.south))
        )
        return f"shiftleft({x}, 32) + {y}"

    def deeper(self) -> "_NestedGrid":
        """Return a copy of this grid with one additional, finer level."""
        return replace(
            self, leaf_size=self.leaf_size / 2**_BITS_PER_LEVEL, depth=self.depth + 1
        )


@dataclass(frozen=True)
class _Tree:
    """A spatial index of points.

    Attributes:
        places: The distinct point locations, each with the smallest ``_id`` at that location.
        branches: Each ``_cell`` with its non-empty ``children``, which are at ``level``.
        fullest_leaf: The maximum number of distinct locations in any leaf.
    """

    grid: _NestedGrid
    places: DataFrame
    branches: DataFrame
    fullest_leaf: int


def _build_search_tree(points: DataFrame, point_id: str, leaf_size: float) -> _Tree:
    valid_points = points.filter("lon IS NOT NULL AND lat IS NOT NULL")
    locations, bounds = checkpoint_with_aggregates(
        aggregate(valid_points, ["lon", "lat"], _id=f"min({point_id})"),
        "min(lon)",
        "min(lat)",
        "greatest(max(lon) - min(lon), max(lat) - min(lat))",
    )
    west, south, extent = (bound or 0.0 for bound in bounds)
    num_bits = math.floor(extent / leaf_size).bit_length()
    grid = _NestedGrid(
        west, south, float(leaf_size), max(1, math.ceil(num_bits / _BITS_PER_LEVEL))
    )

    children = "collect_list(struct(child, west, south, east, north, west_lat))"
    branches, (max_leaf_points,) = checkpoint_with_aggregates(
        aggregate(
            _aggregate_child_cells(locations, grid, 1),
            ["level", "_cell"],
            children=children,
            n="max(n)",
        ),
        f"max(if(level = {grid.depth}, n, 0))",
    )
    return _Tree(grid, locations, branches, max_leaf_points or 0)


def _aggregate_child_cells(
    locations: DataFrame, grid: _NestedGrid, from_level: int
) -> DataFrame:
    """Return the location count and bounding box of each non-empty ``child`` of each ``_cell``.

    The child's westernmost location, its representative point, is at (``west``, ``west_lat``).
    """
    locations_by_level = extend(
        locations, level=f"explode(sequence({from_level}, {grid.depth}))"
    )
    return aggregate(
        extend(
            locations_by_level, _cell=grid.cell("level - 1"), child=grid.cell("level")
        ),
        ["level", "_cell", "child"],
        n="count(*)",
        west="min(lon)",
        south="min(lat)",
        east="max(lon)",
        north="max(lat)",
        west_lat="min_by(lat, lon)",
    )


def _add_bounding_box(polygons: DataFrame, key: str) -> DataFrame:
    return polygons.filter("geom IS NOT NULL").selectExpr(
        key,
        "geom",
        "(min_lon + max_lon) / 2 AS _x",
        "(min_lat + max_lat) / 2 AS _y",
        "(max_lon - min_lon) / 2 AS _rx",
        "(max_lat - min_lat) / 2 AS _ry",
    )


def _descend_tree(
    visited_cells: DataFrame, key: str, metric: DistanceMetric
) -> DataFrame:
    """Expand each polygon's visited cells to the children that may contain its nearest point.

    Bounds are computed in a planar projection scaled at the polygon, then widened to allow for its
    distortion. A polygon touches all four sides of its bounding box, so a point at distance d from
    the box's centre is at most hypot(d, half the diagonal) from the polygon.
    """
    centre_distance_sq = "pow((c.west - _x) * _weight, 2) + pow(c.west_lat - _y, 2)"
    half_diagonal_sq = "pow(_rx * _weight, 2) + pow(_ry, 2)"
    with_planar_bound = extend(
        visited_cells,
        _flat=f"sqrt(array_min(transform(children, c -> {centre_distance_sq})) + {half_diagonal_sq})",
    )
    # Any path within the bound stays in this latitude band; degree lengths vary by up to 1%.
    lat_band = "(_ry + 1.02D * _flat / _weight)"
    upper_bound = f"least(_bound, _flat * {metric.stretch(f'_y - {lat_band}', f'_y + {lat_band}')} + 1e-10)"
    box_distance = _gap("west", "south", "east", "north")
    return (
        with_planar_bound.selectExpr(key, *_BOX, "children", f"{upper_bound} AS _bound")
        .selectExpr("*", "inline(children)")
        .filter(f"{box_distance} <= _bound")
        .selectExpr(
            key,
            *_BOX,
            "child AS _cell",
            f"{box_distance} AS _gap",
            f"min(_bound) OVER (PARTITION BY {key}) AS _bound",
        )
        .filter("_gap <= _bound")
    )


def _prune_by_exact_distance(
    children: DataFrame, key: str, metric: DistanceMetric
) -> DataFrame:
    """Keep child cells whose representative's distance is within their diagonal of the minimum."""
    tolerance = f"1.01D * {metric.between('west', 'south', 'east', 'north')} + {metric.resolution}D"
    with_min_distance = extend(
        children, _best=f"min({metric.value}) OVER (PARTITION BY {key})"
    )
    candidates = with_min_distance.filter(f"{metric.value} <= _best + {tolerance}")
    return checkpoint_df(candidates.selectExpr(key, *_BOX, "child AS _cell", "_bound"))


def _gap(west: str, south: str, east: str, north: str) -> str:
    """Build SQL for the planar distance between the polygon's bounding box and the given box."""
    lon_gap = f"greatest({west} - _x - _rx, _x - _rx - {east}, 0D) * _weight"
    lat_gap = f"greatest({south} - _y - _ry, _y - _ry - {north}, 0D)"
    return f"sqrt(pow({lon_gap}, 2) + pow({lat_gap}, 2))"
