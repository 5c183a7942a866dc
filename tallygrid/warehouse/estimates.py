"""Non-additive metrics, approximated with mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.dates import to_month_key
from tallygrid.functions.sql import decode
from tallygrid.functions.text import normalise_label
from tallygrid.operators.frames import aggregate
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quantiles import approx_percentiles
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.slices import union_transactions
from tallygrid.warehouse.star import add_price_scale

# Grain label for each grouping id of the (branch, month) cube.
_GRAIN_BY_GROUPING_ID = {0: "branch_month", 1: "branch", 2: "month", 3: "all"}


def active_customers(clean: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct paying customers by branch and month, by branch, by month and overall.

    Sketches are built once at the finest grain and merged for the roll-ups. A theta sketch keeps
    the ``2 ** sketch_bits`` smallest hashes: it is exact up to that many customers, with a
    standard error of 0.8% above that by default. Row order and duplicates do not affect it.
    """
    paid_txns = (
        union_transactions(clean["sales"], clean["hire"])
        .filter("total_price > 0 AND customer_id IS NOT NULL AND txn_date IS NOT NULL")
        .selectExpr(
            "customer_id", "staff_id", f"{to_month_key('txn_date')} AS month_id"
        )
    )
    branch_expr = f"{normalise_label('company_branch')} AS company_branch"
    branches = clean["staff"].selectExpr("staff_id", branch_expr).dropna().distinct()
    sketches = aggregate(
        lookup_join(paid_txns, branches, ["staff_id"]),
        ["company_branch", "month_id"],
        customers=f"theta_sketch_agg(customer_id, {sketch_bits})",
    )
    estimate_expr = f"theta_sketch_estimate(theta_union_agg(customers, {sketch_bits}))"
    rolled_up = sketches.cube("company_branch", "month_id").agg(
        F.expr(f"{decode('grouping_id()', _GRAIN_BY_GROUPING_ID)} AS grain"),
        F.expr(f"{estimate_expr} AS active_customers"),
    )
    return rolled_up.select("grain", "company_branch", "month_id", "active_customers")


def sale_quantiles(
    clean: Tables, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive sale totals per category, to validate the price bands."""
    categories = (
        clean["equipment"].select("equipment_id", "category_id").dropna().distinct()
    )
    sales = lookup_join(add_price_scale(clean["sales"]), categories, ["equipment_id"])
    quantiles = approx_percentiles(
        sales, ["category_id"], "total_sales_price", percentiles
    )
    return quantiles.toDF("category_id", "pct", "sales_count", "total_price")
