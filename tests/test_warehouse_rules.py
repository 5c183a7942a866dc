"""Test cleaning rules, price bands and reports on small datasets with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallygrid.warehouse import cleaning, reports, slices, star
from tallygrid.warehouse.sources import read_sources
from tests.support import assert_rows, create_df, physical_plan, rows

HIRE_SCHEMA_TEMPLATE = "start_date date, end_date date, quantity int, unit_hire_price {0}, total_hire_price {0}"
SALES_SCHEMA_TEMPLATE = (
    "sales_id bigint, quantity int, unit_sales_price {0}, total_sales_price {0}"
)
HIRE_SCHEMA_TEMPLATE, SALES_SCHEMA_TEMPLATE = HIRE_SCHEMA_TEMPLATE.format(
    "decimal(18,2)"
), SALES_SCHEMA_TEMPLATE.format("decimal(18,2)")
MONDAY = date(2019, 12, 2)
THURSDAY = date(2019, 12, 5)


def test_repair_hires_recalculates_totals_and_handles_nulls(spark):
    expected_totals = {
        (MONDAY, THURSDAY, 2, 10, 1): 60,
        (MONDAY, THURSDAY, 2, 10, None): None,
        (MONDAY, None, 2, 10, 5): 5,
        (MONDAY, MONDAY, 3, 25, None): 37,
        (MONDAY, MONDAY, -3, 25, 0): -38,
        (MONDAY, MONDAY, None, 25, 9): None,
    }
    hires_df = create_df(
        spark, HIRE_SCHEMA_TEMPLATE, [*expected_totals, (THURSDAY, MONDAY, 1, 1, 1)]
    )
    assert [row[-1] for row in rows(cleaning.repair_hires(hires_df))] == list(
        expected_totals.values()
    )


def test_repair_hires_charges_fractional_days_for_timestamps(spark):
    period = datetime(2020, 1, 1, 6), datetime(2020, 1, 2, 18)
    hires_df = create_df(
        spark,
        HIRE_SCHEMA_TEMPLATE.replace(" date", " timestamp_ntz"),
        [(*period, 2, 10, 0)],
    )
    assert rows(cleaning.repair_hires(hires_df)) == [(*period, 2, 10, 30)]


def test_clean_sales_corrects_negative_quantities_before_recalculating_totals(spark):
    sales_df = create_df(
        spark,
        SALES_SCHEMA_TEMPLATE,
        [(1, -2, 100, -200), (None, 1, 5, None), (152, 1, 5, 5)],
    )
    assert rows(cleaning.clean_sales(sales_df)) == [
        (1, 2, 100, 200),
        (None, 1, 5, None),
    ]
    custom_rules = cleaning.CleaningRules(void_sales=(1,))
    assert rows(cleaning.clean_sales(sales_df, custom_rules).select("sales_id")) == [
        (None,),
        (152,),
    ]


def test_clean_sources_is_idempotent(spark, awkward_dir):
    cleaned_tables = cleaning.clean_sources(read_sources(spark, awkward_dir))
    for name, recleaned_df in cleaning.clean_sources(cleaned_tables).items():
        assert_rows(recleaned_df, rows(cleaned_tables[name]))


def test_medium_price_band_bounds_are_inclusive(spark):
    totals = [None, 0, Decimal("4999.99"), 5000, 10000, Decimal("10000.01")]
    banded_df = star.add_price_scale(
        create_df(spark, "total_sales_price decimal(18,2)", zip(totals))
    )
    assert [band for _, band in rows(banded_df)] == ["LOW", "MED", "MED", "HIGH"]


def test_fact_sales_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = physical_plan(
        star.build_star_from_raw(spark, read_sources(spark, small_dir))["fact_sales"]
    )
    assert "recorded_at" not in plan
    assert "equipment_name" not in plan
    assert "EqualTo(source_name,staff)" in plan


@pytest.fixture(scope="module")
def tiny_star(spark):
    rows_by_table = {
        "fact_sales": [
            (201801, "A", 1, 1, "LOW", 100, 1, 8),
            (202012, None, 1, 1, "HIGH", 50, None, 1),
            (None, "A", 9, 1, "LOW", 1, 1, 1),
        ],
        "fact_hire": [(202007, None, 1, 1, 25, 2, 2)],
        "dim_category": [(1, "Lighting"), (1, "LIGHTING"), (2, "Idle")],
    }
    return {
        name: create_df(spark, star.STAR_TABLES[name].ddl(), data)
        for name, data in rows_by_table.items()
    }


def test_kpi_by_branch_keeps_null_branch_hires_and_sales_in_separate_rows(tiny_star):
    assert rows(reports.kpi_by_branch(tiny_star)) == [
        ("A", 0, 101, 101, None, 11.22),
        (None, 0, 50, 50, None, 50.0),
        (None, 25, 0, 25, 12.5, None),
    ]


def test_revenue_yoy_compares_with_previous_available_year(tiny_star):
    assert rows(reports.revenue_yoy(tiny_star)) == [
        (2018, 0, 100, 100, None, None),
        (2020, 25, 50, 75, -25, -25.0),
    ]


def test_kpi_by_category_repeats_metrics_for_each_description(tiny_star):
    expected_metrics = (25, 12.5, 2, 150, 16.67, 1, 50.0)
    assert rows(reports.kpi_by_category(tiny_star)) == [
        (1, "LIGHTING", *expected_metrics),
        (1, "Lighting", *expected_metrics),
        (2, "Idle", 0, None, 0, 0, None, 0, 0.0),
    ]


def test_slice_metrics_count_fact_row_once_per_matching_dimension_row(tiny_star):
    slices_by_name = {
        "lighting": slices.Slice("sales_revenue", category="LIGHTING"),
        "average": slices.Slice("hire_revenue", per="hire_count", season="Winter"),
        "undated is not winter": slices.Slice("units_sold", season="Winter"),
        "idle": slices.Slice("sales_revenue", category="IDLE"),
    }
    actual_metrics = rows(slices.compute_slice_metrics(tiny_star, slices_by_name))
    assert actual_metrics == list(zip(slices_by_name, [300, 12.5, None, None]))
