"""KPI reports over the star schema.

The two fact tables are unioned and summed in one aggregation, which avoids join fan-out.
Shares and lags use an unpartitioned window, but only over a report's aggregated rows: one per
season, price band, category or year.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.dates import season_from_month_key, year_from_month_key
from tallygrid.functions.numbers import (
    as_revenue,
    revenue_sum,
    rounded_percent,
    rounded_ratio,
)
from tallygrid.functions.sql import decode, literal
from tallygrid.operators.frames import aggregate, extend, union_all
from tallygrid.sources.tables import LazyTables, Tables
from tallygrid.warehouse.star import DEFAULT_BANDS, DIM_CATEGORY

CUBE_DIMENSIONS = (
    "year",
    "season",
    "company_branch",
    "category_id",
    "customer_type_id",
)

_HIRE_REVENUE = "coalesce(hire_revenue, 0)"
_SALES_REVENUE = "coalesce(sales_revenue, 0)"
_TOTAL_REVENUE = as_revenue(f"{_HIRE_REVENUE} + {_SALES_REVENUE}")
_AVERAGE_HIRE = (
    f"{rounded_ratio('hire_revenue', 'hire_count', 2)} AS avg_hire_rev_per_txn"
)
_AVERAGE_SALE = (
    f"{rounded_ratio('sales_revenue', 'sales_count', 2)} AS avg_sale_rev_per_txn"
)
_KPI_EXPRS = (
    f"{_HIRE_REVENUE} AS hire_revenue",
    _AVERAGE_HIRE,
    "coalesce(units_hired, 0) AS num_equip_hired",
    f"{_SALES_REVENUE} AS sales_revenue",
    _AVERAGE_SALE,
    "coalesce(units_sold, 0) AS num_equip_sold",
)


def union_facts(star: Tables) -> DataFrame:
    """Union both fact tables and add year and season; the other table's measures are null."""
    facts = union_all([star["fact_hire"], star["fact_sales"]])
    return extend(
        facts,
        year=year_from_month_key("month_id"),
        season=season_from_month_key("month_id"),
    )


def drill_across(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the six measures of :func:`union_facts` by ``keys``; a sum with no values is null."""
    return aggregate(
        facts,
        keys,
        hire_revenue=as_revenue("sum(hire_revenue)"),
        units_hired="sum(units_hired)",
        hire_count="sum(hire_count)",
        sales_revenue=as_revenue("sum(sales_revenue)"),
        units_sold="sum(units_sold)",
        sales_count="sum(sales_count)",
    )


def _with_revenue_share(
    totals: DataFrame, revenue_expr: str, output_col: str
) -> DataFrame:
    with_grand_total = extend(
        totals, _part=revenue_expr, _whole=f"sum({revenue_expr}) OVER ()"
    )
    return extend(
        with_grand_total, **{output_col: rounded_percent("_part", "_whole", 1)}
    )


def kpi_overall(star: Tables) -> DataFrame:
    """Return one row of unrounded overall KPIs; an empty fact table yields nulls."""
    return drill_across(union_facts(star), []).selectExpr(
        "hire_revenue AS total_hire_revenue",
        "sales_revenue AS total_sales_revenue",
        "units_hired AS num_equip_hired",
        "units_sold AS num_equip_sold",
        "try_divide(double(hire_revenue), hire_count) AS avg_hire_rev_per_txn",
        "try_divide(double(sales_revenue), sales_count) AS avg_sale_rev_per_txn",
    )


def kpi_by_month(star: Tables, first: int = 201804, last: int = 202012) -> DataFrame:
    """Return KPIs for each month in the month dimension from ``first`` to ``last``, inclusive."""
    in_range = f"month_id BETWEEN {first} AND {last}"
    totals = drill_across(union_facts(star).filter(in_range), ["month_id"])
    months = star["dim_month"].filter(in_range).join(totals, "month_id", "left")
    return months.selectExpr("month_id", "year", "season", *_KPI_EXPRS).orderBy(
        "month_id"
    )


def kpi_by_season(star: Tables) -> DataFrame:
    """Return KPIs and revenue share for each season, across all years."""
    totals = drill_across(union_facts(star).filter("month_id IS NOT NULL"), ["season"])
    shares = _with_revenue_share(totals, _TOTAL_REVENUE, "total_rev_share_pct")
    return shares.selectExpr("season", *_KPI_EXPRS, "total_rev_share_pct").orderBy(
        "season"
    )


def kpi_by_branch(star: Tables) -> DataFrame:
    """Return revenue and averages for each branch with transactions, highest revenue first.

    Hires and sales with a null branch get separate rows, as they may be from different branches.
    """
    is_null_branch_sale = "company_branch IS NULL AND hire_count IS NULL"
    facts = extend(union_facts(star), _unplaced_sale=is_null_branch_sale)
    return (
        drill_across(facts, ["company_branch", "_unplaced_sale"])
        .selectExpr(
            "company_branch",
            f"{_HIRE_REVENUE} AS hire_revenue",
            f"{_SALES_REVENUE} AS sales_revenue",
            f"{_TOTAL_REVENUE} AS total_revenue",
            _AVERAGE_HIRE,
            _AVERAGE_SALE,
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("company_branch"))
    )


def kpi_by_category(star: Tables) -> DataFrame:
    """Return KPIs and revenue share per ``dim_category`` row, even if it has no transactions."""
    totals = drill_across(union_facts(star), ["category_id"])
    categories = star["dim_category"].join(totals, "category_id", "left")
    return (
        _with_revenue_share(categories, _TOTAL_REVENUE, "total_rev_share_pct")
        .selectExpr(
            "category_id", "category_description", *_KPI_EXPRS, "total_rev_share_pct"
        )
        .orderBy(
            F.desc("total_rev_share_pct"), *map(F.asc_nulls_last, DIM_CATEGORY.columns)
        )
    )


def kpi_by_customer_type(star: Tables) -> DataFrame:
    """Return KPIs per ``dim_customer_type`` row, even if it has no transactions."""
    totals = drill_across(union_facts(star), ["customer_type_id"])
    customer_types = star["dim_customer_type"].join(totals, "customer_type_id", "left")
    report = customer_types.selectExpr(
        "customer_type_id", "description AS customer_type", *_KPI_EXPRS
    )
    return report.orderBy(
        F.asc_nulls_last("customer_type"), F.asc_nulls_last("customer_type_id")
    )


def kpi_by_price_scale(star: Tables) -> DataFrame:
    """Return sales revenue, count, average and share for each price band, from LOW to HIGH."""
    totals = aggregate(
        star["fact_sales"],
        ["price_scale"],
        sales_revenue=revenue_sum("sales_revenue"),
        sales_count="sum(sales_count)",
    )
    ranks = {band: rank for rank, band in enumerate(DEFAULT_BANDS.descriptions())}
    return (
        _with_revenue_share(totals, "sales_revenue", "rev_share_pct")
        .selectExpr(
            "price_scale",
            "sales_revenue",
            "sales_count AS sales_txn",
            _AVERAGE_SALE,
            "rev_share_pct",
        )
        .orderBy(F.expr(decode("price_scale", ranks, otherwise=len(ranks))))
    )


def revenue_yoy(star: Tables) -> DataFrame:
    """Return annual revenue, compared with the most recent prior year that has transactions."""
    yearly = drill_across(
        union_facts(star).filter("month_id IS NOT NULL"), ["year"]
    ).selectExpr(
        "year",
        f"{_HIRE_REVENUE} AS hire_rev",
        f"{_SALES_REVENUE} AS sales_rev",
        f"{_TOTAL_REVENUE} AS total_rev",
        f"lag({_TOTAL_REVENUE}) OVER (ORDER BY year) AS previous_rev",
    )
    change_expr = "total_rev - previous_rev"
    with_growth = extend(
        yearly,
        yoy_change=as_revenue(change_expr),
        yoy_growth_pct=rounded_percent(change_expr, "previous_rev", 1),
    )
    return with_growth.drop("previous_rev").orderBy("year")


def year_activity(star: Tables, year: int = 2020) -> DataFrame:
    """Summarise a year in one row: sales fact rows (not individual sales), units sold and hired."""
    in_year = f"month_id BETWEEN {year * 100 + 1} AND {year * 100 + 12}"
    return aggregate(
        union_facts(star).filter(in_year),
        [],
        year=literal(year),
        sales_cells="count(sales_count)",
        high_sales_cells="count_if(price_scale = 'HIGH')",
        units_sold="sum(units_sold)",
        units_hired="sum(units_hired)",
    )


def revenue_cube(star: Tables) -> DataFrame:
    """Return subtotals for all 32 grouping sets of the cube dimensions.

    ``rollup_mask`` has a bit set for each rolled-up dimension, which distinguishes a subtotal
    from an actual null key.
    """
    totals = drill_across(union_facts(star), CUBE_DIMENSIONS)
    measures = [name for name in totals.columns if name not in CUBE_DIMENSIONS]
    dtypes = dict(totals.dtypes)
    cube = totals.cube(*CUBE_DIMENSIONS).agg(
        F.expr("int(grouping_id()) AS rollup_mask"),
        *(
            F.expr(f"cast(coalesce(sum({m}), 0) AS {dtypes[m]}) AS {m}")
            for m in measures
        ),
    )
    return cube.select("rollup_mask", *CUBE_DIMENSIONS, *measures)


REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    report.__name__: report
    for report in (
        kpi_overall,
        kpi_by_month,
        kpi_by_season,
        kpi_by_branch,
        kpi_by_category,
        kpi_by_customer_type,
        kpi_by_price_scale,
        revenue_yoy,
        year_activity,
    )
}

# Column aliases that the reports use for each fact table's revenue.
_REVENUE_COLUMNS = {
    "hire_revenue": {"hire_revenue", "total_hire_revenue", "hire_rev"},
    "sales_revenue": {"sales_revenue", "total_sales_revenue", "sales_rev"},
}


def build_standard_reports(star: Tables) -> Tables:
    """Return the nine standard reports by name."""
    return LazyTables(
        **{name: partial(report, star) for name, report in REPORTS.items()}
    )


def compute_control_totals(reports: Tables) -> DataFrame:
    """Return each report's row count and revenue totals, for reconciling the reports."""

    def summarise_report(name: str, report: DataFrame) -> DataFrame:
        sum_exprs = {}
        for measure, aliases in _REVENUE_COLUMNS.items():
            column = next(
                (c for c in report.columns if c in aliases), as_revenue("NULL")
            )
            sum_exprs[measure] = as_revenue(f"sum({column})")
        return aggregate(
            report, [], report_name=literal(name), row_count="count(*)", **sum_exprs
        )

    return union_all(summarise_report(name, report) for name, report in reports.items())
