"""Reports on the access metrics by block, suburb and council.

Suburbs are grouped by name, and blocks with no matching suburb are excluded. Descending rankings
sort nulls first so that blocks or suburbs with missing metrics stay visible. Ties are broken by
block code or suburb name, ascending.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import round_double, rounded_percent, rounded_ratio
from tallygrid.functions.sql import case_when
from tallygrid.operators.frames import aggregate, extend, union_with_labels, union_all
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.quantiles import approx_percentiles, exact_median
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.transit.stops import BLOCK_KEY, DEFAULT_STUDY, with_suburb

DENSITY_COL = "stop_density_per_km2"
DISTANCE_COL = "nearest_stop_m"

# Distance band labels, keyed by inclusive upper bound in metres.
DISTANCE_BANDS = {
    200: "0-200m (Excellent)",
    400: "200-400m (Good)",
    600: "400-600m (Moderate)",
    800: "600-800m (Poor)",
}
OVERFLOW_BAND_LABEL = "800m+ (Very Poor)"


def _sort_descending(
    df: DataFrame, sort_col: str, tiebreak_col: str = "suburb_name"
) -> DataFrame:
    return df.orderBy(F.desc_nulls_first(sort_col), F.asc_nulls_last(tiebreak_col))


def _rank_top_blocks(df: DataFrame, sort_col: str, top: int) -> DataFrame:
    """Return the top blocks with their rank in ``place``, limiting first to keep the window small."""
    rank_expr = f"row_number() OVER (ORDER BY {sort_col} DESC NULLS FIRST, {BLOCK_KEY})"
    return extend(_sort_descending(df, sort_col, BLOCK_KEY).limit(top), place=rank_expr)


def _aggregate_by_suburb(
    blocks: DataFrame, suburbs: DataFrame, /, **agg_exprs: str
) -> DataFrame:
    return aggregate(with_suburb(blocks, suburbs), ["suburb_name"], **agg_exprs)


# Density


def suburb_concentration(
    blocks: DataFrame, suburbs: DataFrame, min_blocks: int = 10, top: int = 20
) -> DataFrame:
    """Return the suburbs with the most blocks in the study, and the total area of those blocks."""
    totals = _aggregate_by_suburb(
        blocks,
        suburbs,
        industrial_blocks="count(*)",
        area_km2=round_double("sum(areasqkm21)", 2),
    )
    eligible_suburbs = totals.filter(f"industrial_blocks >= {min_blocks}")
    return _sort_descending(eligible_suburbs, "industrial_blocks").limit(top)


def density_listing(density: DataFrame) -> DataFrame:
    """Return every block's stop counts, sorted by ascending density."""
    count_cols = ("stop_count", "distinct_stops")
    block_density = density.select(
        BLOCK_KEY, "mb_cat21", "areasqkm21", *count_cols, DENSITY_COL
    )
    return block_density.orderBy(F.asc_nulls_last(DENSITY_COL), BLOCK_KEY)


def densest_blocks(density: DataFrame, top: int = 10) -> DataFrame:
    """Return the blocks with the most stops per square kilometre."""
    block_density = density.select(
        BLOCK_KEY, "mb_cat21", "areasqkm21", "stop_count", DENSITY_COL
    )
    return _sort_descending(block_density, DENSITY_COL, BLOCK_KEY).limit(top)


def _summarise_density_class(
    density: DataFrame,
    suburbs: DataFrame,
    condition: str,
    min_blocks: int,
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate by suburb, using only the blocks whose density satisfies ``condition``."""
    return _aggregate_by_suburb(
        density.filter(f"{DENSITY_COL} {condition}"),
        suburbs,
        industrial_blocks="count(*)",
        avg_density=round_double(f"avg({DENSITY_COL})", 2),
        **agg_exprs,
    ).filter(f"industrial_blocks >= {min_blocks}")


def high_density_suburbs(
    density: DataFrame,
    suburbs: DataFrame,
    above: float = 10,
    min_blocks: int = 3,
    top: int = 15,
) -> DataFrame:
    """Return the top suburbs by the average stop density of their high-density blocks."""
    suburb_stats = _summarise_density_class(
        density,
        suburbs,
        f"> {above}",
        min_blocks,
        max_density=round_double(f"max({DENSITY_COL})", 2),
        total_stops="sum(stop_count)",
    )
    return _sort_descending(suburb_stats, "avg_density").limit(top)


def mid_density_suburbs(
    density: DataFrame,
    suburbs: DataFrame,
    low: float = 3,
    high: float = 8,
    min_blocks: int = 3,
) -> DataFrame:
    """Return all suburbs with at least ``min_blocks`` medium-density blocks."""
    suburb_stats = _summarise_density_class(
        density,
        suburbs,
        f"BETWEEN {low} AND {high}",
        min_blocks,
        total_stops="sum(stop_count)",
    )
    return _sort_descending(suburb_stats, "avg_density")


def low_density_suburbs(
    density: DataFrame,
    suburbs: DataFrame,
    below: float = 2,
    min_blocks: int = 3,
    top: int = 20,
) -> DataFrame:
    """Return the suburbs with the most low-density blocks."""
    suburb_stats = _summarise_density_class(
        density,
        suburbs,
        f"< {below}",
        min_blocks,
        blocks_with_zero_stops="count_if(stop_count = 0)",
    )
    return _sort_descending(suburb_stats, "industrial_blocks").limit(top)


# Coverage


def coverage_summary(
    coverage_by_method: Mapping[str, DataFrame],
    radius_m: float = DEFAULT_STUDY.radius_m,
) -> DataFrame:
    """Return covered and uncovered block counts and the coverage rate, one row per method."""
    counts_by_method = {
        method: aggregate(
            coverage,
            [],
            total_blocks="count(*)",
            covered_blocks="sum(int(covered))",
            uncovered_blocks="sum(int(NOT covered))",
        )
        for method, coverage in coverage_by_method.items()
    }
    rate_exprs = {
        f"coverage_rate_{radius_m:.0f}m": rounded_ratio(
            "covered_blocks", "total_blocks", 4
        ),
        "coverage_rate_percent": rounded_percent("covered_blocks", "total_blocks", 2),
    }
    return extend(union_with_labels(counts_by_method, "method"), **rate_exprs)


def coverage_gaps(
    coverage: DataFrame, suburbs: DataFrame, min_uncovered: int = 5, top: int = 15
) -> DataFrame:
    """Return the suburbs with the most uncovered blocks."""
    counts = _aggregate_by_suburb(
        coverage,
        suburbs,
        total_blocks="count(*)",
        uncovered_blocks="count_if(NOT covered)",
    ).filter(f"uncovered_blocks >= {min_uncovered}")
    rate_expr = rounded_percent("uncovered_blocks", "total_blocks", 1)
    return _sort_descending(
        extend(counts, uncovered_rate_percent=rate_expr), "uncovered_blocks"
    ).limit(top)


# Distance


def farthest_blocks(nearest: DataFrame, top: int = 10) -> DataFrame:
    """Return the blocks farthest from a stop."""
    return _sort_descending(
        nearest.select(BLOCK_KEY, DISTANCE_COL, DENSITY_COL), DISTANCE_COL, BLOCK_KEY
    ).limit(top)


def isolated_blocks(nearest: DataFrame, suburbs: DataFrame, top: int = 10) -> DataFrame:
    """Return the blocks farthest from a stop, with their rank and suburb.

    Distance and density are each rounded to two precisions, for use in tables and in report text.
    """
    return _rank_top_blocks(
        with_suburb(nearest, suburbs), DISTANCE_COL, top
    ).selectExpr(
        "place AS isolation_rank",
        BLOCK_KEY,
        "suburb_name",
        f"{round_double(DISTANCE_COL, 2)} AS distance_m",
        f"{round_double(DISTANCE_COL, 0)} AS distance_whole_m",
        f"{round_double(DENSITY_COL, 2)} AS stop_density",
        f"{round_double(DENSITY_COL, 1)} AS stop_density_short",
    )


def find_nearest_stop_mismatches(
    nearest_by_degrees: DataFrame, nearest_by_metres: DataFrame
) -> DataFrame:
    """Find the blocks whose nearest stop in degrees is not the nearest in metres, largest error first."""
    joined = nearest_by_degrees.toDF(BLOCK_KEY, "map_stop_id", "map_stop_m").join(
        nearest_by_metres.toDF(BLOCK_KEY, "ground_stop_id", "ground_stop_m"), BLOCK_KEY
    )
    differences = extend(
        joined, overstated_m=round_double("map_stop_m - ground_stop_m", 2)
    )
    return _sort_descending(
        differences.filter("overstated_m > 0"), "overstated_m", BLOCK_KEY
    )


def distance_stats(nearest: DataFrame) -> DataFrame:
    """Return one row with the mean, exact median, minimum and maximum distance.

    ``nearest`` is scanned more than once.
    """
    median = exact_median(nearest, [], DISTANCE_COL).scalar()
    summary = aggregate(
        nearest,
        [],
        total_blocks="count(*)",
        mean=f"avg({DISTANCE_COL})",
        min=f"min({DISTANCE_COL})",
        max=f"max({DISTANCE_COL})",
    )
    stat_names = ("mean", "median", "min", "max")
    stat_exprs = (
        f"{round_double(name, 2)} AS {name}_distance_m" for name in stat_names
    )
    return summary.withColumn("median", median).selectExpr("total_blocks", *stat_exprs)


def distance_quantiles(
    nearest: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate distance percentiles per land use and overall ('All') in a single scan."""
    exploded = nearest.selectExpr(
        "explode(array(mb_cat21, 'All')) AS land_use", DISTANCE_COL
    )
    percentiles = approx_percentiles(exploded, ["land_use"], DISTANCE_COL, percents)
    return percentiles.toDF("land_use", "pct", "block_count", "distance_m")


def suburbs_beyond(
    nearest: DataFrame, suburbs: DataFrame, metres: int = 800
) -> DataFrame:
    """Return all suburbs that have blocks more than ``metres`` from the nearest stop."""
    count_col = f"blocks_beyond_{metres}m"
    suburb_stats = _aggregate_by_suburb(
        nearest.filter(f"{DISTANCE_COL} > {metres}"),
        suburbs,
        **{count_col: "count(*)"},
        avg_distance_m=round_double(f"avg({DISTANCE_COL})", 2),
        max_distance_m=round_double(f"max({DISTANCE_COL})", 2),
    )
    return _sort_descending(suburb_stats, count_col)


def distance_bands(
    nearest: DataFrame,
    bands: Mapping[int, str] = DISTANCE_BANDS,
    beyond: str = OVERFLOW_BAND_LABEL,
) -> DataFrame:
    """Count the blocks in each distance band; null distances fall in the overflow band."""
    band_expr = case_when(
        {bands[limit]: f"{DISTANCE_COL} <= {limit}" for limit in sorted(bands)}, beyond
    )
    return aggregate(
        extend(nearest, distance_category=band_expr),
        ["distance_category"],
        block_count="count(*)",
        avg_distance_m=round_double(f"avg({DISTANCE_COL})", 2),
    ).orderBy(F.asc_nulls_last("avg_distance_m"))


# Score


def suburb_scores(
    score: DataFrame, suburbs: DataFrame, min_blocks: int = 3, top: int = 15
) -> DataFrame:
    """Return the suburbs with the highest average access score."""
    score_aggs = {
        f"{stat}_score": round_double(f"{stat}(access_score)", 4)
        for stat in ("avg", "min", "max")
    }
    suburb_stats = _aggregate_by_suburb(
        score, suburbs, block_count="count(*)", **score_aggs
    )
    return _sort_descending(
        suburb_stats.filter(f"block_count >= {min_blocks}"), "avg_score"
    ).limit(top)


def top_scored_blocks(score: DataFrame, suburbs: DataFrame, top: int = 10) -> DataFrame:
    """Return the blocks with the highest access score, with their rank and suburb."""
    return _rank_top_blocks(
        with_suburb(score, suburbs), "access_score", top
    ).selectExpr(
        "place AS rank",
        BLOCK_KEY,
        "access_score AS score",
        "suburb_name AS suburb",
        f"{round_double(DENSITY_COL, 2)} AS density",
        f"{round_double(DISTANCE_COL, 0)} AS distance_m",
    )


def block_overview(
    score: DataFrame,
    shape_coverage: DataFrame,
    centroid_coverage: DataFrame,
    suburbs: DataFrame,
) -> DataFrame:
    """Join all access metrics into one row per block in the study."""
    return (
        with_suburb(score, suburbs, "left")
        .join(
            shape_coverage.toDF(BLOCK_KEY, "covered_by_shape").hint("merge"), BLOCK_KEY
        )
        .join(
            centroid_coverage.toDF(BLOCK_KEY, "covered_by_centroid").hint("merge"),
            BLOCK_KEY,
        )
        .select(
            BLOCK_KEY,
            "mb_cat21",
            "suburb_name",
            "stop_count",
            DENSITY_COL,
            "covered_by_shape",
            "covered_by_centroid",
            DISTANCE_COL,
            "access_score",
        )
    )


def council_summary(
    score: DataFrame, coverage: DataFrame, councils: DataFrame
) -> DataFrame:
    """Aggregate the access metrics by council.

    A block counts towards every council it maps to. Unmatched blocks are grouped under null keys.
    """
    council_cols = ["lga_code_2021", "lga_name_2021"]
    council_lookup = councils.selectExpr(
        f"mb_code_2021 AS {BLOCK_KEY}", *council_cols
    ).distinct()
    blocks = checkpoint_df(
        score.join(coverage, BLOCK_KEY)
        .join(broadcast_if_small(council_lookup), BLOCK_KEY, "left")
        .select(*council_cols, "stop_count", "covered", DISTANCE_COL, "access_score")
    )
    # Union each median into its council's group as an extra row to avoid a null-safe join.
    return aggregate(
        union_all([blocks, exact_median(blocks, council_cols, DISTANCE_COL)]),
        council_cols,
        block_count="count(covered)",
        total_stops="sum(stop_count)",
        covered_blocks="count_if(covered)",
        median_distance_m="max(median)",
        avg_score="avg(access_score)",
    )
