"""Extract the published layers within a bounding box, for a map sheet or a GIS project."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallygrid.operators.frames import aggregate, union_with_labels
from tallygrid.operators.spatial import filter_by_bbox
from tallygrid.sources.tables import LazyTables, TableFolder
from tallygrid.transit.stops import BLOCK_KEY

# Paths of the spatially clustered layers, relative to the output folder of a transit run.
LAYERS = {"blocks": "region/blocks", "stops": "region/stops", "access": "access/score"}


def extract_window(
    published: TableFolder, bbox: Sequence[float], target: TableFolder
) -> DataFrame:
    """Write each layer's features in a (west, south, east, north) box and return a feature list.

    Geometries are not clipped and measures are not recomputed: a block keeps its stop count and
    score from the full study, or nulls if it was outside the study. A stop's count is its number
    of rows within the bounding box.
    """

    def filter_layer(path: str) -> DataFrame:
        return filter_by_bbox(published[path], bbox)

    extracted = target.write_all(
        LazyTables(
            **{name: partial(filter_layer, path) for name, path in LAYERS.items()}
        )
    )
    measures = extracted["access"].select(BLOCK_KEY, "stop_count", "access_score")
    blocks = (
        extracted["blocks"]
        .select(BLOCK_KEY, "mb_cat21")
        .join(measures, BLOCK_KEY, "left")
    )
    stops = aggregate(extracted["stops"], ["stop_id"], stop_count="count(*)")
    features = {
        "block": blocks.withColumnRenamed(BLOCK_KEY, "feature_id"),
        "stop": stops.withColumnRenamed("stop_id", "feature_id"),
    }
    return union_with_labels(features, "layer")
