"""Test medians, approximate aggregates and fitted models against exact reference results."""

import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from tallygrid.functions.dates import month_key_range
from tallygrid.operators.clustering import Clustering, fit_clustering
from tallygrid.operators.quantiles import approx_percentiles, exact_median
from tallygrid.warehouse import estimates, queries
from tallygrid.warehouse.sql import WITH_WAREHOUSE
from tests.support import (
    assert_percentiles,
    assert_rows,
    create_df,
    group_by_key,
    rows,
    sql_rows,
)


@pytest.mark.parametrize("max_values", [3, 100_000])
def test_median_is_exact_for_skewed_distributions(spark, max_values):
    rng = random.Random(10)
    groups = {
        "even": [1.0, 2.0, 4.0, 10.0],
        None: [rng.lognormvariate(0, 9) for _ in range(501)],
        "zeros": [0.0] * 300 + [rng.random() for _ in range(200)],
        "split": [rng.random() + offset for offset in (-1e9, 1e9) for _ in range(50)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(200)] + [-1e6, 1e6],
        "single": [-5.0],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, x double", [*data, ("no values", None)])
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(exact_median(df, ["key"], "x", max_values), expected, tolerance=0)
    global_median = statistics.median(value for _, value in data if value is not None)
    assert rows(exact_median(df, [], "x", max_values)) == [(global_median,)]


def test_approx_percentiles_on_large_groups(spark):
    df = spark.range(60_000).selectExpr("id % 2 AS key", "exp(hash(id) / 1e9) AS x")
    actual = rows(approx_percentiles(df, ["key"], "x", [1, 50, 99]))
    assert_percentiles(actual, group_by_key(rows(df)))


def test_sale_quantiles(spark, awkward_dir):
    totals_sql = f"""{WITH_WAREHOUSE} SELECT category_id, total_sales_price FROM banded_sales
                 NATURAL JOIN (SELECT DISTINCT equipment_id, category_id FROM equipment)
                 WHERE category_id IS NOT NULL"""
    actual = rows(queries.approx_sale_quantiles(spark, awkward_dir))
    assert_percentiles(actual, group_by_key(sql_rows(totals_sql, awkward_dir)))


def test_active_customer_count_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""{WITH_WAREHOUSE}
        SELECT ['branch_month', 'branch', 'month', 'all'][grouping(company_branch, month_id) + 1],
               company_branch, month_id, count(DISTINCT customer_id)
        FROM (SELECT *, strftime(txn_date, '%Y%m')::int AS month_id FROM transactions)
             JOIN staff USING (staff_id)
        WHERE total_price > 0 AND customer_id IS NOT NULL AND month_id > 0 AND company_branch != ''
        GROUP BY CUBE (company_branch, month_id)"""
    assert_rows(
        queries.approx_active_customers(spark, awkward_dir),
        sql_rows(exact_sql, awkward_dir),
    )


def test_active_customer_estimate_ignores_duplicates_at_high_cardinality(spark):
    def estimate_active_customers(copies: int) -> int:
        common_exprs = [
            "id % 90000 AS customer_id",
            "1L AS staff_id",
            "1 AS equipment_id",
            "1 AS quantity",
        ]
        ids_df = spark.range(90_000 * copies)
        date_literal = "DATE '2020-01-01'"
        clean_tables = {
            "sales": ids_df.selectExpr(
                *common_exprs,
                "id AS sales_id",
                f"{date_literal} AS sales_date",
                "1 AS total_sales_price",
            ),
            "hire": ids_df.selectExpr(
                *common_exprs,
                "id AS hire_id",
                f"{date_literal} AS start_date",
                "0 AS total_hire_price",
            ),
            "staff": create_df(
                spark, "staff_id bigint, company_branch string", [(1, "a")]
            ),
        }
        return (
            estimates.active_customers(clean_tables)
            .filter("grain = 'all'")
            .first()
            .active_customers
        )

    assert (
        estimate_active_customers(1)
        == estimate_active_customers(3)
        == pytest.approx(90_000, rel=0.03)
    )


def test_forecasts_match_numpy_least_squares(spark, awkward_dir, folder, monkeypatch):
    monthly_revenue_sql = f"""{WITH_WAREHOUSE}
        SELECT 'sale', category_id, month_id, sum(sales_revenue) FROM fact_sales GROUP BY ALL
        UNION ALL
        SELECT 'hire', category_id, month_id, sum(hire_revenue) FROM fact_hire GROUP BY ALL"""
    revenue = {
        row[:3]: row[3]
        for row in sql_rows(monthly_revenue_sql, awkward_dir)
        if row[1] is not None
    }
    months = month_key_range(201804, 202012)
    design_matrix = np.column_stack(
        [np.eye(4)[[m % 100 % 12 // 3 for m in months]], range(len(months))]
    )
    expected_forecasts, expected_models = [], []
    for series_key in {key[:2] for key in revenue if key[2] in months[:27]}:
        observed = [revenue.get((*series_key, month), 0) for month in months]
        *intercepts, slope = np.linalg.lstsq(
            design_matrix[:27], np.array(observed[:27], float)
        )[0].tolist()
        season_intercepts = zip(("Summer", "Autumn", "Winter", "Spring"), intercepts)
        expected_models += [
            (*series_key, *season_intercept, slope)
            for season_intercept in season_intercepts
        ]
        fitted = design_matrix @ [*intercepts, slope]
        expected_forecasts += [
            (*series_key, *row) for row in zip(months, fitted.tolist(), observed)
        ][27:]
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: folder)
    actual = rows(queries.seasonal_revenue_forecast(spark, awkward_dir))
    assert_rows(
        sorted(actual), sorted(expected_forecasts), ordered=True, tolerance=1e-5
    )
    assert_rows(
        sorted(rows(folder["models"])),
        sorted(expected_models),
        ordered=True,
        tolerance=1e-5,
    )


def compute_cost_and_nearest_clusters(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the within-cluster sum of squares and the nearest cluster label for each point."""
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return (
        squared_distances[np.arange(len(points)), cluster_indices].sum(),
        unique_labels[squared_distances.argmin(axis=1)],
    )


def test_customer_segment_cost_is_close_to_best_kmeans_restart(spark, awkward_dir):
    activity_sql = f"""{WITH_WAREHOUSE}
        SELECT customer_id, count(*), sum(total_price), max(max(txn_date)) OVER () - max(txn_date)
        FROM transactions SEMI JOIN clean_customer USING (customer_id)
        WHERE total_price > 0 AND txn_date IS NOT NULL GROUP BY customer_id"""
    actual = rows(queries.customer_segments(spark, awkward_dir))
    assert_rows([row[:4] for row in actual], sql_rows(activity_sql, awkward_dir))

    points = np.log1p(np.array([row[1:4] for row in actual], float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[4] for row in actual])
    costs = []
    for labels in np.random.default_rng(11).integers(4, size=(50, len(points))):
        for _ in range(40):
            cost, labels = compute_cost_and_nearest_clusters(points, labels)
        costs.append(cost)
    cost, nearest_labels = compute_cost_and_nearest_clusters(points, segments)
    assert set(segments) == {0, 1, 2, 3}
    assert cost <= 1.05 * min(costs) and (nearest_labels == segments).mean() >= 0.98


@pytest.mark.parametrize("values", [[], [5.0] * 3, [0.0, 1e-6, 1e-6, 2e-6, 100.0]])
def test_restored_model_assigns_one_cluster_per_distinct_row_up_to_k(
    spark, folder, values
):
    df = create_df(spark, "x double, y double", [(value, 0.1) for value in values])
    model = fit_clustering(df, ["x", "y"], k=4)
    restored = Clustering.from_table(
        folder.write("model", model.to_table(spark)), ["x", "y"]
    )
    assert restored == model
    assignments = set(rows(df.selectExpr("x", restored.nearest_centre())))
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(values))
    )


def test_percentile_returns_input_value_beyond_double_precision(spark):
    totals = [
        (1, Decimal("1234567890123456.78")),
        (None, Decimal("9999999999999999.99")),
    ]
    df = create_df(spark, "category int, total decimal(18,2)", totals)
    result_df = approx_percentiles(df, ["category"], "total", [50])
    assert_rows(result_df.select("category", "value"), totals)
