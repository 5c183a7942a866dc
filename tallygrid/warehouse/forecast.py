"""Forecast monthly revenue per category with a linear trend and seasonality.

The model is ordinary least squares with an intercept per season and a shared slope. Every series
covers the same months, so each coefficient is a fixed weighted sum of its revenues, and all
series are fitted in a single aggregation.
"""

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame

from tallygrid.functions.dates import SEASONS, month_key_range
from tallygrid.functions.numbers import revenue_sum
from tallygrid.functions.sql import decode
from tallygrid.operators.frames import aggregate, literal_table
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.reports import union_facts

SERIES_KEY = ("kind", "category_id")
TRAINING_MONTHS = (201804, 202006)
HOLDOUT_MONTHS = (202007, 202012)

_SEASON_OF_MONTH = {
    month: season for season, months in SEASONS.items() for month in months
}


def monthly_revenue(star: Tables) -> DataFrame:
    """Aggregate ``revenue`` by kind (sale or hire), category and month."""
    facts = union_facts(star).filter("category_id IS NOT NULL AND month_id IS NOT NULL")
    labelled = facts.selectExpr(
        "if(hire_count IS NULL, 'sale', 'hire') AS kind",
        "category_id",
        "month_id",
        "coalesce(sales_revenue, hire_revenue) AS revenue",
    )
    return aggregate(
        labelled, [*SERIES_KEY, "month_id"], revenue=revenue_sum("revenue")
    )


def fit_models(
    series: DataFrame, training_months: tuple[int, int] = TRAINING_MONTHS
) -> DataFrame:
    """Fit the ``level`` and ``slope`` for each series and season, treating missing months as 0.

    ``level`` is the season's intercept: its fitted revenue at the start of ``training_months``.
    ``slope`` is the change per month.
    """
    month_index = {
        month: i for i, month in enumerate(month_key_range(*training_months))
    }
    months_by_season = {
        season: [m for m in month_index if _get_season(m) == season]
        for season in SEASONS
    }
    if not all(months_by_season.values()):
        raise ValueError("the training months must include every season")
    mean_index = {
        season: fmean(month_index[m] for m in months)
        for season, months in months_by_season.items()
    }
    deviations = {
        month: month_index[month] - mean_index[_get_season(month)]
        for month in month_index
    }
    sum_of_squares = sum(value**2 for value in deviations.values())

    fitted = aggregate(
        series.filter(
            f"month_id BETWEEN {training_months[0]} AND {training_months[1]}"
        ),
        SERIES_KEY,
        slope=_weighted_revenue_expr(
            {month: value / sum_of_squares for month, value in deviations.items()}
        ),
        **{
            f"mean_{season}": _weighted_revenue_expr(
                dict.fromkeys(months, 1 / len(months))
            )
            for season, months in months_by_season.items()
        },
    )
    levels = ", ".join(
        f"'{season}', mean_{season} - slope * {mean_index[season]}D"
        for season in SEASONS
    )
    unpivot_expr = f"stack({len(SEASONS)}, {levels}) AS (season, level)"
    return fitted.selectExpr(*SERIES_KEY, unpivot_expr, "slope")


def forecast_revenue(
    models: DataFrame,
    series: DataFrame,
    months: tuple[int, int] = HOLDOUT_MONTHS,
    training_start: int = TRAINING_MONTHS[0],
) -> DataFrame:
    """Forecast revenue per series for a range of months, alongside actuals (0 if missing)."""
    indexed_months = enumerate(month_key_range(training_start, months[1]))
    horizon = literal_table(
        models.sparkSession,
        {"month_id": "int", "season": "string", "step": "int"},
        [
            (month, _get_season(month), step)
            for step, month in indexed_months
            if month >= months[0]
        ],
    )
    return (
        models.join(horizon.hint("broadcast"), "season")
        .join(series, [*SERIES_KEY, "month_id"], "left")
        .selectExpr(
            *SERIES_KEY,
            "month_id",
            "level + slope * step AS forecast_revenue",
            "coalesce(revenue, 0) AS actual_revenue",
        )
    )


def _get_season(month_id: int) -> str:
    return _SEASON_OF_MONTH[month_id % 100]


def _weighted_revenue_expr(weights: Mapping[int, float]) -> str:
    return f"sum(double(revenue) * {decode('month_id', weights, otherwise=0.0)})"
