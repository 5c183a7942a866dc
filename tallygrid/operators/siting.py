"""Greedy maximum coverage: select the sites that cover the most points within a radius."""

from pyspark.sql import DataFrame

from tallygrid.functions.metrics import METRES, DistanceMetric
from tallygrid.functions.sql import literal
from tallygrid.operators.frames import aggregate, literal_table, union_all
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.spatial import points_near_points
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates

_SITE_COLUMNS = ("site", "origin_lon", "origin_lat")


def select_max_coverage_sites(
    points: DataFrame,
    key: str,
    radius: float,
    sites: int,
    metric: DistanceMetric = METRES,
) -> DataFrame:
    """Greedily select up to ``sites`` points, each covering the most uncovered points.

    Ties are broken by the smallest key, which must be unique. Points with identical coordinates
    are first aggregated into one weighted location, so duplicates are never joined to each other.
    Initial gains are computed once, without materializing the pairs. Each selection then updates
    only the gains of candidates within twice the radius.

    Returns:
        ``pick_no``, the key, ``lon``, ``lat``, ``newly_covered`` and ``still_uncovered``.
    """
    valid_points = points.filter("lon IS NOT NULL AND lat IS NOT NULL")
    weighted = aggregate(
        valid_points, ["lon", "lat"], place=f"min({key})", weight="count(*)"
    )
    locations, (uncovered_count,) = checkpoint_with_aggregates(weighted, "sum(weight)")

    def compute_gains(candidates: DataFrame, targets: DataFrame) -> DataFrame:
        origins = candidates.selectExpr("place AS site", "lon", "lat")
        pairs = points_near_points(origins, targets, radius, metric)
        return checkpoint_df(aggregate(pairs, _SITE_COLUMNS, gain="sum(weight)"))

    initial_gains = gains = compute_gains(locations, locations)
    selected, losses, uncovered = [], [], locations
    while uncovered_count and len(selected) < sites:
        if selected:
            distance = metric.between(*map(literal, selected[-1][2:4]), "lon", "lat")
            is_covered = f"{distance} <= {literal(float(radius))}"
            affected = locations.filter(f"{distance} <= {2.02 * radius}D")
            losses.append(compute_gains(affected, uncovered.filter(is_covered)))
            uncovered = uncovered.filter(f"NOT {is_covered}")
            total_losses = aggregate(union_all(losses), ["site"], lost="sum(gain)")
            joined = initial_gains.join(
                broadcast_if_small(total_losses), "site", "left"
            )
            gains = joined.selectExpr(
                *_SITE_COLUMNS, "gain - coalesce(lost, 0) AS gain"
            )
        site, lon, lat, gain = gains.orderBy(
            "gain", "site", ascending=[False, True]
        ).first()
        uncovered_count -= gain
        selected.append((len(selected) + 1, site, lon, lat, gain, uncovered_count))
    schema = {
        "pick_no": "int",
        key: dict(points.dtypes)[key],
        "lon": "double",
        "lat": "double",
        "newly_covered": "bigint",
        "still_uncovered": "bigint",
    }
    return literal_table(points.sparkSession, schema, selected)
