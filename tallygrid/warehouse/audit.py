"""Data quality audits of the raw sources, for review before and after cleaning."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tallygrid.functions.numbers import as_price
from tallygrid.functions.sql import literal, is_in
from tallygrid.operators import quality
from tallygrid.operators.frames import aggregate, union_with_labels, union_all
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.repair import drop_null_keys
from tallygrid.sources.tables import LazyTables, Tables
from tallygrid.warehouse import cleaning
from tallygrid.warehouse.sources import SOURCES

UNIQUE_ID_SOURCES = ("customer", "address", "equipment", "sales")
REQUIRED_COLUMNS = {
    "customer": ("customer_id",),
    "address": ("address_id", "postcode"),
    "equipment": ("equipment_id",),
    "hire": ("hire_id",),
    "sales": ("sales_id",),
}
FREE_TEXT_COLUMNS = {
    "gender": "customer",
    "suburb": "address",
    "equipment_name": "equipment",
}

WATCHLIST_CUSTOMER_IDS = (52,)
WATCHLIST_SALE_IDS = (151, 152)
PLACEHOLDER_TEXTS = ("null",)


def run_audits(raw: Tables, clean: Tables) -> Tables:
    """Return all audit results by name, plus the rows that fail each not-null check."""
    return LazyTables(
        duplicate_keys=lambda: duplicate_keys(raw),
        missing_values=lambda: missing_values(raw),
        orphan_references=lambda: find_orphan_references(raw, clean),
        placeholder_categories=lambda: find_placeholder_categories(
            raw["category"], raw["equipment"]
        ),
        value_domains=lambda: count_free_text_values(raw),
        suspect_customer_rows=lambda: find_suspect_customers(raw["customer"]),
        suspect_sale_rows=lambda: find_suspect_sales(raw["sales"]),
        hire_rule_violations=lambda: find_hire_rule_violations(raw["hire"]),
        sale_rule_violations=lambda: find_sale_rule_violations(raw["sales"]),
    ) | find_incomplete_rows(raw)


def duplicate_keys(raw: Tables) -> DataFrame:
    """Return duplicate ids per source with their row counts; null ids count as one group."""
    columns = ("key_value", "row_count")
    duplicates = {
        name: quality.find_duplicate_keys(raw[name], SOURCES[name].key).toDF(*columns)
        for name in UNIQUE_ID_SOURCES
    }
    return union_with_labels(duplicates, "table_name")


def missing_values(raw: Tables) -> DataFrame:
    """Count the nulls in each required column."""
    counts = {
        name: quality.count_nulls(raw[name], cols)
        for name, cols in REQUIRED_COLUMNS.items()
    }
    return union_with_labels(counts, "table_name")


def find_incomplete_rows(raw: Tables) -> LazyTables:
    """Return the rows counted by :func:`missing_values`, one table per source and column."""

    def find_null_rows(name: str, column: str) -> DataFrame:
        return quality.find_nulls(raw[name], column)

    return LazyTables(
        **{
            f"{name}_without_{column}": partial(find_null_rows, name, column)
            for name, columns in REQUIRED_COLUMNS.items()
            for column in columns
        }
    )


def find_orphan_references(raw: Tables, clean: Tables) -> DataFrame:
    """Return raw rows whose foreign key has no match in the cleaned parent table."""
    return union_all(
        quality.find_orphans(raw[spec.name], clean[parent], column).selectExpr(
            f"{literal(spec.name)} AS child_table",
            f"{literal(column)} AS child_column",
            f"{spec.key[0]} AS child_id",
            f"{column} AS missing_id",
            "masked",
        )
        for spec in SOURCES.values()
        for column, parent in spec.links.items()
    )


def find_placeholder_categories(
    category: DataFrame,
    equipment: DataFrame,
    placeholders: Iterable[str] = PLACEHOLDER_TEXTS,
) -> DataFrame:
    """Return categories with a placeholder description and the equipment row count of each."""
    placeholder_df = quality.find_values(category, "category_description", placeholders)
    return quality.count_children(placeholder_df, equipment, "category_id").toDF(
        "category_id", "ref_cnt"
    )


def count_free_text_values(raw: Tables) -> DataFrame:
    """Count the rows for each distinct value of the free-text columns."""
    counts = {
        column: quality.value_counts(raw[name], [column]).toDF(
            "column_value", "row_count"
        )
        for column, name in FREE_TEXT_COLUMNS.items()
    }
    return union_with_labels(counts, "column_name")


def find_suspect_customers(
    customer: DataFrame, watchlist: Iterable[int] = WATCHLIST_CUSTOMER_IDS
) -> DataFrame:
    """Return the distinct customer rows whose id is duplicated or on the watchlist."""
    return _find_suspect_rows(customer, "customer_id", watchlist)


def find_suspect_sales(
    sales: DataFrame, watchlist: Iterable[int] = WATCHLIST_SALE_IDS
) -> DataFrame:
    """Return the distinct sales whose id is duplicated or on the watchlist.

    ``recorded_at`` is ignored, so a resent sale counts as an exact duplicate.
    """
    return _find_suspect_rows(sales.drop("recorded_at"), "sales_id", watchlist)


def _find_suspect_rows(df: DataFrame, key: str, watchlist: Iterable[int]) -> DataFrame:
    """Return the distinct rows whose key is duplicated or on the watchlist.

    ``copies`` counts each row's occurrences; ``conflicting`` flags keys with differing rows.
    """
    non_null_df = drop_null_keys(df, key)
    distinct_rows = aggregate(non_null_df, df.columns, copies="count(*)")
    suspect_keys = (
        aggregate(
            distinct_rows, [key], conflicting="count(*) > 1", repeated="sum(copies) > 1"
        )
        .filter(f"repeated OR {is_in(key, watchlist)}")
        .drop("repeated")
    )
    return lookup_join(distinct_rows, suspect_keys, [key], keys_from=non_null_df)


def find_hire_rule_violations(hire: DataFrame) -> DataFrame:
    """Return hires with an incorrect total, an end date before the start or a same-day return."""
    expected_total = as_price(cleaning.hire_list_price_expr(hire))
    return hire.selectExpr(
        "hire_id",
        "start_date",
        "end_date",
        "total_hire_price",
        f"{expected_total} AS expected_total",
        f"({expected_total} != total_hire_price) IS TRUE AS price_mismatch",
        f"({cleaning.REVERSED_HIRE}) IS TRUE AS reversed",
        f"({cleaning.SAME_DAY_HIRE}) IS TRUE AS same_day",
    ).filter("price_mismatch OR reversed OR same_day")


def find_sale_rule_violations(sales: DataFrame) -> DataFrame:
    """Return sales with an incorrect total or a negative quantity."""
    expected_total = as_price(cleaning.SALE_LIST_PRICE)
    return sales.selectExpr(
        "sales_id",
        "quantity",
        "unit_sales_price",
        "total_sales_price",
        f"{expected_total} AS expected_total",
        f"({expected_total} != total_sales_price) IS TRUE AS price_mismatch",
        f"({cleaning.NEGATIVE_QUANTITY}) IS TRUE AS negative_quantity",
    ).filter("price_mismatch OR negative_quantity")
