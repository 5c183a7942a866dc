"""Compare every warehouse query expressible in SQL with DuckDB, on dirty and empty tables."""

import pytest

from tallygrid.warehouse import queries, sql
from tests.support import assert_matches_sql, physical_plan

SQL_BY_QUERY = {
    queries.warehouse_clean: sql.CLEANING_COUNTS,
    queries.star_build: sql.STAR_SUMMARY,
    queries.warehouse_reports: sql.CONTROL_TOTALS,
    queries.warehouse_end_to_end: sql.KPI_BY_SEASON,
    queries.duplicate_keys: sql.DUPLICATE_KEYS,
    queries.missing_values: sql.MISSING_VALUES,
    queries.orphan_references: sql.ORPHAN_REFERENCES,
    queries.placeholder_categories: sql.PLACEHOLDER_CATEGORIES,
    queries.value_domains: sql.VALUE_DOMAINS,
    queries.suspect_customer_rows: sql.SUSPECT_CUSTOMER_ROWS,
    queries.suspect_sale_rows: sql.SUSPECT_SALE_ROWS,
    queries.hire_rule_violations: sql.HIRE_RULE_VIOLATIONS,
    queries.sale_rule_violations: sql.SALE_RULE_VIOLATIONS,
    queries.revenue_reconciliation: sql.REVENUE_RECONCILIATION,
    queries.star_key_violations: sql.STAR_KEY_VIOLATIONS,
    queries.column_profile: sql.COLUMN_PROFILE,
    queries.clean_customers: sql.CLEAN_CUSTOMERS,
    queries.clean_hires: sql.CLEAN_HIRES,
    queries.clean_sales: sql.CLEAN_SALES,
    queries.sales_with_scale: sql.SALES_WITH_SCALE,
    queries.dim_month: sql.DIM_MONTH,
    queries.label_dimensions: sql.LABEL_DIMENSIONS,
    queries.fact_sales: sql.FACT_SALES,
    queries.fact_hire: sql.FACT_HIRE,
    queries.kpi_overall: sql.KPI_OVERALL,
    queries.kpi_by_month: sql.KPI_BY_MONTH,
    queries.kpi_by_season: sql.KPI_BY_SEASON,
    queries.kpi_by_branch: sql.KPI_BY_BRANCH,
    queries.kpi_by_category: sql.KPI_BY_CATEGORY,
    queries.kpi_by_customer_type: sql.KPI_BY_CUSTOMER_TYPE,
    queries.kpi_by_price_scale: sql.KPI_BY_PRICE_SCALE,
    queries.revenue_yoy: sql.REVENUE_YOY,
    queries.year_activity: sql.YEAR_ACTIVITY,
    queries.revenue_cube: sql.REVENUE_CUBE,
    queries.star_slices: sql.STAR_SLICES,
    queries.category_transactions: sql.CATEGORY_TRANSACTIONS,
    queries.large_summer_sales: sql.LARGE_SUMMER_SALES,
    queries.equipment_peak_demand: sql.PEAK_DEMAND,
}

NON_EMPTY_QUERIES = (
    queries.warehouse_clean,
    queries.star_build,
    queries.warehouse_reports,
    queries.star_slices,
    queries.revenue_cube,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize("query", NON_EMPTY_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.kpi_by_month,
        queries.revenue_reconciliation,
        queries.clean_hires,
        queries.star_slices,
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    ("query", "start"),
    [(queries.kpi_by_month, "2018-04-01"), (queries.year_activity, "2020-01-01")],
)
def test_date_filters_are_pushed_down_to_scans(
    spark, small_dir, no_broadcasts, query, start
):
    plan = physical_plan(query(spark, small_dir))
    for date_col in ("sales_date", "start_date"):
        assert (
            f"GreaterThanOrEqual({date_col},{start}), LessThan({date_col},2021-01-01)"
            in plan
        )
