"""Predefined warehouse queries. Each takes a SparkSession and the input data directory.

Queries that write output use a new scratch folder. To customise the folder, the cleaning rules
or the price bands, call the underlying functions directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.quality import profile_columns
from tallygrid.plans import warehouse as plan
from tallygrid.sources.scratch import checkpoint_df, scratch_folder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import (
    audit,
    estimates,
    fleet,
    forecast,
    reports,
    segments,
    slices,
    star,
)
from tallygrid.warehouse.cleaning import clean_sources
from tallygrid.warehouse.reconciliation import reconcile_revenue
from tallygrid.warehouse.sources import read_sources


def _clean(spark: SparkSession, data_dir: str) -> Tables:
    return clean_sources(read_sources(spark, data_dir))


def _build_star(spark: SparkSession, data_dir: str) -> Tables:
    return star.build_star_from_raw(spark, read_sources(spark, data_dir))


def _build_unaggregated_star(spark: SparkSession, data_dir: str) -> Tables:
    return star.build_star_from_raw(spark, read_sources(spark, data_dir), roll_up=False)


# Publishing


def warehouse_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy, audit, clean and publish the sources; count each one's input, output and changed rows."""
    return plan.publish_clean(
        read_sources(spark, data_dir), scratch_folder(spark, "clean")
    )


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and validate its keys; count rows and violations per table."""
    tables = star.build_star(spark, _clean(spark, data_dir))
    return plan.publish_star(tables, scratch_folder(spark, "star"))


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, publish the report suite from it and return the control totals."""
    folder = scratch_folder(spark, "warehouse")
    star_tables = folder.subfolder("star").write_all(_build_star(spark, data_dir))
    return plan.publish_reports(star_tables, folder.subfolder("reports"))


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the cleaning stage, resume it and return the season report."""
    output_dir = scratch_folder(spark, "warehouse").path
    plan.run_warehouse(spark, data_dir, output_dir, stop_after="clean")
    return plan.run_warehouse(spark, data_dir, output_dir).subfolder("reports")[
        "kpi_by_season"
    ]


# Audits


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the customer, address, equipment and sales tables."""
    return audit.duplicate_keys(read_sources(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows with a null id or postcode, and count them per source and column."""
    raw = read_sources(spark, data_dir)
    scratch_folder(spark, "incomplete").write_all(audit.find_incomplete_rows(raw))
    return audit.missing_values(raw)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that reference an unknown customer, type, address, category or staff member."""
    raw = read_sources(spark, data_dir)
    return audit.find_orphan_references(raw, clean_sources(raw))


def placeholder_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories whose description is the string 'null', with their equipment row counts."""
    raw = read_sources(spark, data_dir)
    return audit.find_placeholder_categories(raw["category"], raw["equipment"])


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each distinct gender, suburb and equipment name."""
    return audit.count_free_text_values(read_sources(spark, data_dir))


def suspect_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a duplicate or watchlisted id, flagging conflicting records."""
    return audit.find_suspect_customers(read_sources(spark, data_dir)["customer"])


def suspect_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a duplicate or watchlisted id, distinguishing resends from corrections."""
    return audit.find_suspect_sales(read_sources(spark, data_dir)["sales"])


def hire_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw hires with an incorrect total, reversed dates or a same-day return."""
    return audit.find_hire_rule_violations(read_sources(spark, data_dir)["hire"])


def sale_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales with an incorrect total or a negative quantity."""
    return audit.find_sale_rule_violations(read_sources(spark, data_dir)["sales"])


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw sales and hires against the fact tables."""
    return reconcile_revenue(read_sources(spark, data_dir))


def star_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate a primary or foreign key of the star schema."""
    return star.key_violations(_build_star(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the star schema's columns, including null counts and maximum string lengths."""
    return profile_columns(_build_star(spark, data_dir))


# Cleaned sources and star schema


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exact duplicates and null ids removed."""
    return _clean(spark, data_dir)["customer"]


def clean_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repriced hires, excluding orphans and rows with reversed dates."""
    return _clean(spark, data_dir)["hire"].drop("recorded_at")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-void sales with negative quantities and totals corrected."""
    return _clean(spark, data_dir)["sales"].drop("recorded_at")


def sales_with_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with a positive total, labelled with their price band."""
    return star.add_price_scale(clean_sales(spark, data_dir))


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have transactions, with their year and season."""
    return _build_star(spark, data_dir)["dim_month"]


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the category, branch, customer type and price scale dimensions."""
    return star.union_dimension_members(_build_star(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, branch, category, customer type and price band."""
    return _build_star(spark, data_dir)["fact_sales"]


def fact_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hires by start month, branch, category and customer type."""
    return _build_star(spark, data_dir)["fact_hire"]


# Reports


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, units and revenue per transaction."""
    return reports.kpi_overall(_build_unaggregated_star(spark, data_dir))


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs from April 2018 to December 2020."""
    raw = read_sources(spark, data_dir)
    months = (201804, 202012)
    star_tables = star.build_star_from_raw(spark, raw, roll_up=False, months=months)
    return reports.kpi_by_month(star_tables, *months)


def kpi_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hire and sales KPIs and revenue share by season."""
    return reports.kpi_by_season(_build_unaggregated_star(spark, data_dir))


def kpi_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue per transaction by branch."""
    return reports.kpi_by_branch(_build_unaggregated_star(spark, data_dir))


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hire and sales KPIs and revenue share by equipment category."""
    return reports.kpi_by_category(_build_unaggregated_star(spark, data_dir))


def kpi_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hire and sales KPIs by customer type."""
    return reports.kpi_by_customer_type(_build_unaggregated_star(spark, data_dir))


def kpi_by_price_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales revenue, count, average and share by price band."""
    return reports.kpi_by_price_scale(_build_unaggregated_star(spark, data_dir))


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue with year-over-year change and growth."""
    return reports.revenue_yoy(_build_unaggregated_star(spark, data_dir))


def year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales fact row counts and units sold and hired for 2020."""
    star_tables = star.build_star_from_raw(
        spark, read_sources(spark, data_dir), months=(202001, 202012)
    )
    return reports.year_activity(star_tables, 2020)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals over year, season, branch, category and customer type."""
    return reports.revenue_cube(_build_unaggregated_star(spark, data_dir))


def star_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for the eight standard business questions."""
    return slices.compute_slice_metrics(_build_unaggregated_star(spark, data_dir))


def category_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales in category 8 and hires in category 14."""
    return slices.get_category_transactions(_clean(spark, data_dir))


def large_summer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales above 10,000 from December to February."""
    return slices.filter_large_sales_in_months(_clean(spark, data_dir)["sales"])


# Estimates and models


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by branch and month, with roll-ups."""
    return estimates.active_customers(_clean(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sale totals by category."""
    return estimates.sale_quantiles(_clean(spark, data_dir))


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category models, and compare forecasts with actuals for H2 2020."""
    series = checkpoint_df(
        forecast.monthly_revenue(_build_unaggregated_star(spark, data_dir))
    )
    models = scratch_folder(spark, "forecast").write(
        "models", forecast.fit_models(series)
    )
    return forecast.forecast_revenue(models, series)


def equipment_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent units and the number of days on hire for each equipment model."""
    return fleet.peak_demand(_clean(spark, data_dir)["hire"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a four-segment model, and assign each active customer to a segment."""
    activity = segments.customer_activity(_clean(spark, data_dir))
    model = segments.fit_segments(activity)
    scratch_folder(spark, "segments").write("model", model.to_table(spark))
    return segments.assign_segments(activity, model)
