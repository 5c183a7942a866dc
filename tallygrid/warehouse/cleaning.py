"""Idempotent cleaning transformations for the operational sources.

Every transformation passes extra columns through unchanged.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame

from tallygrid.functions.dates import elapsed_days
from tallygrid.functions.numbers import as_price
from tallygrid.functions.sql import all_not_null, case_when, literal, is_in
from tallygrid.operators.frames import extend
from tallygrid.operators.joins import HotKeySample
from tallygrid.operators.quality import flag_orphans
from tallygrid.operators.repair import (
    delete_where,
    drop_null_keys,
    drop_orphans,
    update_where,
)
from tallygrid.sources.tables import LazyTables, Tables

REVERSED_HIRE = "end_date < start_date"
SAME_DAY_HIRE = "end_date = start_date"
NEGATIVE_QUANTITY = "quantity < 0"
SALE_LIST_PRICE = "unit_sales_price * quantity"


@dataclass(frozen=True)
class CleaningRules:
    """Business rules applied during cleaning.

    Attributes:
        dropped_customer_types: Exact descriptions of the duplicate customer types to drop.
        category_names: Corrected descriptions by category id.
        void_sales: Ids of sales that never took place.
        same_day_rate: Fraction of the daily price charged for a same-day return.
    """

    dropped_customer_types: tuple[str, ...] = ("business",)
    category_names: Mapping[int, str] = field(default_factory=lambda: {15: "Unknown"})
    void_sales: tuple[int, ...] = (152,)
    same_day_rate: Decimal = Decimal("0.5")


DEFAULT_RULES = CleaningRules()


def clean_sources(raw: Tables, rules: CleaningRules = DEFAULT_RULES) -> LazyTables:
    """Return all eight sources, cleaned. Addresses, equipment and staff pass through unchanged."""
    clean = LazyTables(
        address=lambda: raw["address"],
        category=lambda: clean_categories(raw["category"], rules),
        customer=lambda: clean_customers(raw["customer"]),
        customer_type=lambda: clean_customer_types(raw["customer_type"], rules),
        equipment=lambda: raw["equipment"],
        hire=lambda: clean_hires(raw["hire"], clean["customer"], raw["staff"], rules),
        sales=lambda: clean_sales(raw["sales"], rules),
        staff=lambda: raw["staff"],
    )
    return clean


def clean_categories(
    category: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the corrected category descriptions."""
    for category_id, name in rules.category_names.items():
        category = update_where(
            category,
            is_in("category_id", [category_id]),
            {"category_description": literal(name)},
        )
    return category


def clean_customer_types(
    customer_types: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the duplicate customer types listed in the rules."""
    return delete_where(
        customer_types, is_in("description", rules.dropped_customer_types)
    )


def clean_customers(customer: DataFrame) -> DataFrame:
    """Drop rows with a null id and exact duplicates. Conflicting rows for an id are all kept."""
    return drop_null_keys(customer, "customer_id").distinct()


def hire_list_price_expr(hire: DataFrame) -> str:
    """Return the SQL expression for a hire's list price: days * unit price * quantity."""
    days = elapsed_days("start_date", "end_date", dict(hire.dtypes)["start_date"])
    return f"unit_hire_price * (bigint(quantity) * {days})"


def reprice_hires(hire: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Recompute totals whose inputs are all non-null, and discount same-day hires.

    The discounted price is rounded down to a whole amount. Any other null total stays null.
    """
    is_complete = all_not_null(
        "start_date", "end_date", "quantity", "unit_hire_price", "total_hire_price"
    )
    same_day_price = as_price(
        f"floor(unit_hire_price * quantity * {literal(rules.same_day_rate)})"
    )
    price = (
        f"if({SAME_DAY_HIRE}, {same_day_price}, {as_price(hire_list_price_expr(hire))})"
    )
    return update_where(
        hire, f"{SAME_DAY_HIRE} OR {is_complete}", {"total_hire_price": price}
    )


def repair_hires(hire: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop hires with reversed dates and reprice the rest, without joining other tables."""
    return reprice_hires(delete_where(hire, REVERSED_HIRE), rules)


def clean_hires(
    hire: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Repair hires and drop those with an unknown customer or staff id.

    ``customer`` must already be cleaned.
    """
    sample = HotKeySample(hire, ["customer_id"], ["staff_id"])
    valid_customer_hires = drop_orphans(
        repair_hires(hire, rules), customer, "customer_id", sample
    )
    return drop_orphans(valid_customer_hires, staff, "staff_id", sample)


def assess_hires(
    hire: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every hire, repriced, with its ``raw_total`` and a ``drop_reason``.

    ``drop_reason`` is null for exactly the rows that :func:`clean_hires` keeps.
    """
    flagged = reprice_hires(extend(hire, raw_total="total_hire_price"), rules)
    sample = HotKeySample(hire, ["customer_id"], ["staff_id"])
    flagged = flag_orphans(flagged, customer, "customer_id", "_no_customer", sample)
    flagged = flag_orphans(flagged, staff, "staff_id", "_no_staff", sample)
    drop_reason = case_when(
        {
            "unknown_customer": "_no_customer",
            "unknown_staff": "_no_staff",
            "reversed": REVERSED_HIRE,
        }
    )
    return flagged.selectExpr(
        *hire.columns, "raw_total", f"{drop_reason} AS drop_reason"
    )


def reprice_sales(sales: DataFrame) -> DataFrame:
    """Make negative quantities positive, then recompute totals whose inputs are all non-null."""
    corrected = update_where(
        sales, NEGATIVE_QUANTITY, {"quantity": "try_subtract(0, quantity)"}
    )
    is_complete = all_not_null("quantity", "unit_sales_price", "total_sales_price")
    return update_where(
        corrected, is_complete, {"total_sales_price": as_price(SALE_LIST_PRICE)}
    )


def clean_sales(sales: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop void sales and reprice the rest.

    Duplicates and sales with an unknown customer or staff id are kept.
    """
    return reprice_sales(delete_where(sales, is_in("sales_id", rules.void_sales)))
