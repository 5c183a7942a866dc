"""Estimate the fraction of each polygon's area that is within a given distance of any point.

Each batch of point-polygon pairs produces a bitmap of the covered sample locations per polygon,
and Spark merges the bitmaps with a bitwise OR. Overlapping buffers are therefore counted once, and
the points near a polygon are never collected into a list, however many there are.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.functions.kernels import split_batch_by_bytes
from tallygrid.functions.metrics import METRES
from tallygrid.functions.spots import SAMPLES_PER_POLYGON, compute_coverage_bitmaps
from tallygrid.operators.frames import aggregate, union_all
from tallygrid.operators.joins import salted_join
from tallygrid.operators.layers import BOUNDS_COLUMNS
from tallygrid.operators.spatial import buffered_box_join
from tallygrid.sources.scratch import checkpoint_df


def compute_covered_share(
    points: DataFrame, polygons: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Compute ``covered_share``, from 0 to 1, for each polygon with a non-zero area.

    The error is typically below 0.01. A polygon with no point within the radius gets exactly 0.
    """
    geometries = checkpoint_df(
        polygons.filter("geom IS NOT NULL").select(key, "geom", *BOUNDS_COLUMNS)
    )
    distinct_points = points.select("lon", "lat").distinct()
    candidates = buffered_box_join(
        distinct_points, geometries.drop("geom"), BOUNDS_COLUMNS, radius_m, METRES
    )
    # Add a null point per polygon to emulate an outer join, whose skewed keys Spark cannot split.
    padded_candidates = union_all(
        [candidates.drop(*BOUNDS_COLUMNS), geometries.select(key)]
    )
    # A sort-merge join keeps a polygon's pairs adjacent, so it is sampled only once per salt.
    pairs = salted_join(
        padded_candidates, geometries.select(key, "geom").hint("merge"), [key]
    )

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_batch_by_bytes(batch):
                yield compute_coverage_bitmaps(batch[row_slice], radius_m)

    bitmaps = pairs.mapInArrow(
        compute_bitmaps, f"{key} {dict(geometries.dtypes)[key]}, spots binary"
    )
    share_expr = f"bitmap_count(bitmap_or_agg(spots)) / {SAMPLES_PER_POLYGON}"
    return aggregate(bitmaps, [key], covered_share=share_expr)
