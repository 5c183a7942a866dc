"""Medians and percentiles for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.operators.frames import aggregate, extend
from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import checkpoint_df

MAX_VALUES_PER_TASK = 200_000
HISTOGRAM_BINS = 4_096


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Return the approximate percentile ``value`` and exact ``row_count`` per group and ``pct``.

    Each value comes from the input, with a rank error of at most ``row_count / accuracy``. Nulls
    are ignored. The sketch stores doubles, so other types need a second scan to recover the
    original value for each estimate.
    """
    # Pack the keys into a struct to make the join null-safe.
    values = df.filter(f"{column} IS NOT NULL").selectExpr(
        f"struct({', '.join(keys)}) AS grp",
        f"{column} AS value",
        f"double({column}) AS estimate",
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    estimates = f"percentile_approx(estimate, array({fractions}), {accuracy})"
    group_stats = aggregate(values, ["grp"], row_count="count(*)", estimates=estimates)
    stack_args = ", ".join(
        f"{percent}, estimates[{i}]" for i, percent in enumerate(percents)
    )
    unpivot_expr = f"stack({len(percents)}, {stack_args}) AS (pct, value)"
    percentiles = group_stats.selectExpr("grp", "row_count", unpivot_expr)
    if dict(df.dtypes)[column] != "double":
        estimate_lookup = checkpoint_df(
            percentiles.withColumnRenamed("value", "estimate")
        )
        matches = lookup_join(values, estimate_lookup, ["grp", "estimate"])
        percentiles = aggregate(
            matches, ["grp", "row_count", "pct"], value="min(value)"
        )
    return percentiles.select("grp.*", "pct", "row_count", "value")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return the exact ``median`` of each group's finite values, omitting groups with none.

    Spark's built-in ``median`` collects a whole group in one task. This instead uses histograms to
    narrow the range around the one or two middle ranks until at most ``max_values`` values remain
    in each, and sorts only those. ``df`` is scanned once per histogram, so it should be stored or
    checkpointed.
    """
    # Pack the keys into a struct to make the join null-safe.
    group_exprs = [f"struct({', '.join(keys)}) AS grp"] if keys else []
    finite_rows = df.filter(f"abs({column}) < double('inf')")
    values = finite_rows.selectExpr(*group_exprs, f"double({column}) AS value")
    group_columns = values.columns[:-1]

    # Each range contains `n` of a group's `total` values, and `below` counts the smaller values.
    ranges = checkpoint_df(
        extend(_compute_range_stats(values, group_columns), below="0L", total="n")
    )
    while not ranges.filter(f"n > {max_values} AND low < high").isEmpty():
        histogram_bin = (
            f"floor((value / 2 - low / 2) / (high / 2 - low / 2) * {HISTOGRAM_BINS})"
        )
        ranges = checkpoint_df(
            _narrow_median_ranges(values, ranges, f"if(low < high, {histogram_bin}, 0)")
        )
    middle_values = _narrow_median_ranges(values, ranges, "value")
    medians = aggregate(
        middle_values, group_columns, median="min(low) / 2 + max(low) / 2"
    )
    return medians.selectExpr(*(f"grp.{key}" for key in keys), "median")


def _compute_range_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(values, keys, n="count(*)", low="min(value)", high="max(value)")


def _narrow_median_ranges(
    values: DataFrame, ranges: DataFrame, bin_expr: str
) -> DataFrame:
    """Split each range into bins and keep those that contain a middle rank.

    ``bin_expr`` must be non-decreasing in ``value``.
    """
    group_columns = values.columns[:-1]
    if group_columns:
        with_ranges = lookup_join(values, ranges, group_columns)
    else:
        range_array = ranges.selectExpr("collect_list(struct(*))").scalar()
        with_ranges = values.withColumn("spans", range_array).selectExpr(
            "value", "inline(spans)"
        )
    binned = extend(with_ranges.filter("value BETWEEN low AND high"), part=bin_expr)
    bin_stats = _compute_range_stats(binned, [*group_columns, "total", "below", "part"])
    preceding_count = f"sum(n) OVER (PARTITION BY {', '.join([*group_columns, 'below'])} ORDER BY low) - n"
    ranked = bin_stats.selectExpr(
        *group_columns,
        "n",
        "low",
        "high",
        f"below + {preceding_count} AS below",
        "total",
    )
    return ranked.filter("below <= total DIV 2 AND below + n > (total - 1) DIV 2")
