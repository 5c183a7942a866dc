"""Scalar metrics over slices of the star schema, and transaction-level drill-through queries."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.functions.dates import (
    SEASONS,
    season_from_month_key,
    year_from_month_key,
)
from tallygrid.functions.numbers import revenue_sum
from tallygrid.functions.sql import literal, is_in
from tallygrid.operators.frames import aggregate, extend, union_all
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.quality import find_values
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.reports import union_facts
from tallygrid.warehouse.star import FACTS


@dataclass(frozen=True)
class Slice:
    """A metric definition: the sum of a measure, or a ratio of two sums, with optional filters.

    Attributes:
        measure: The measure column to sum, from either fact table.
        per: An optional measure from the same fact table whose sum is the denominator.
        category: The category description to match, in upper case.
        customer_type: A substring of the customer type description to match, in upper case.
    """

    measure: str
    per: str | None = None
    month_id: int | None = None
    year: int | None = None
    season: str | None = None
    company_branch: str | None = None
    price_scale: str | None = None
    category: str | None = None
    customer_type: str | None = None


STANDARD_SLICES = {
    "sales_jan_2020": Slice("sales_revenue", month_id=202001),
    "units_sold_winter_2018": Slice("units_sold", year=2018, season="Winter"),
    "units_hired_business": Slice("units_hired", customer_type="BUSINESS"),
    "hire_revenue_branch": Slice("hire_revenue", company_branch="CLAYTON"),
    "trailers_hired_summer": Slice(
        "units_hired", season="Summer", category="TRAILERS", customer_type="INDIVIDUAL"
    ),
    "avg_sale_lighting_2019": Slice(
        "sales_revenue", per="sales_count", year=2019, category="LIGHTING"
    ),
    "avg_hire_vehicles_individual": Slice(
        "hire_revenue",
        per="hire_count",
        category="VEHICLES",
        customer_type="INDIVIDUAL",
    ),
    "high_sales_summer": Slice("sales_revenue", season="Summer", price_scale="HIGH"),
}

_FACT_FILTER_COLUMNS = ("month_id", "year", "season", "company_branch", "price_scale")
_DIMENSION_FILTERS: dict[str, Callable[[str], str]] = {
    "category": lambda name: f"upper(category_description) = {literal(name)}",
    "customer_type": lambda substring: f"contains(upper(description), {literal(substring)})",
}


def compute_slice_metrics(
    star: Tables, slices: Mapping[str, Slice] = STANDARD_SLICES
) -> DataFrame:
    """Compute one (``question``, ``answer``) row per slice in a single pass over the fact tables.

    ``answer`` is null when no values match. A fact row is counted once for each dimension row that
    matches a filter. Each dimension is pre-aggregated to a match count per join key and slice, so
    a single join serves all slices.
    """
    facts, metric_exprs = _prepare_slice_aggregates(
        star, union_facts(star), list(slices.values())
    )
    stack_args = (
        f"{literal(name)}, double({sql})" for name, sql in zip(slices, metric_exprs)
    )
    return facts.selectExpr(
        f"stack({len(metric_exprs)}, {', '.join(stack_args)}) AS (question, answer)"
    )


def compute_single_slice_metric(star: Tables, question: Slice) -> DataFrame:
    """Compute one slice's ``answer`` from only the tables it needs; sums are not cast to double."""
    fact = next(star[spec.name] for spec in FACTS if question.measure in spec.columns)
    with_date_parts = extend(
        fact,
        year=year_from_month_key("month_id"),
        season=season_from_month_key("month_id"),
    )
    facts, (metric_expr,) = _prepare_slice_aggregates(star, with_date_parts, [question])
    return facts.selectExpr(f"{metric_expr} AS answer")


def sales_by_scale(star: Tables, season: str = "Summer") -> DataFrame:
    """Sum sales revenue by price band for the given season across all years."""
    season_sales = star["fact_sales"].filter(
        f"{season_from_month_key('month_id')} = {literal(season)}"
    )
    return aggregate(
        season_sales, ["price_scale"], sales_revenue=revenue_sum("sales_revenue")
    )


def _prepare_slice_aggregates(
    star: Tables, facts: DataFrame, slices: Sequence[Slice]
) -> tuple[DataFrame, list]:
    """Return the facts joined to dimension match counts, and a SQL aggregate for each slice."""
    weights: list[list[str]] = [[] for _ in slices]
    for name, build_predicate in _DIMENSION_FILTERS.items():
        match_counts = {}
        for i, question in enumerate(slices):
            if (filter_value := getattr(question, name)) is not None:
                match_counts[f"{name}_rows_{i}"] = (
                    f"nullif(count_if({build_predicate(filter_value)}), 0)"
                )
                weights[i].append(f"{name}_rows_{i}")
        if match_counts:
            join_key = [f"{name}_id"]
            facts = lookup_join(
                facts,
                aggregate(star[f"dim_{name}"], join_key, **match_counts),
                join_key,
                "left",
            )
    return facts, list(map(_slice_metric_sql, slices, weights))


def _slice_metric_sql(question: Slice, weights: list[str]) -> str:
    filters = {column: getattr(question, column) for column in _FACT_FILTER_COLUMNS}
    predicates = [
        f"{name} = {literal(value)}"
        for name, value in filters.items()
        if value is not None
    ]

    def weighted_sum_sql(measure: str) -> str:
        weighted = " * ".join([measure, *weights])
        return f"sum({weighted}) FILTER (WHERE {' AND '.join(predicates) or 'true'})"

    if question.per is None:
        return weighted_sum_sql(question.measure)
    return f"try_divide(double({weighted_sum_sql(question.measure)}), {weighted_sum_sql(question.per)})"


def union_transactions(sales: DataFrame, hire: DataFrame) -> DataFrame:
    """Union sales and hires into a common schema, with ``kind`` identifying the source.

    Hires use their start date as ``txn_date``.
    """

    def align_schema(
        df: DataFrame, kind: str, id_col: str, date_col: str, total_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{literal(kind)} AS kind",
            f"{id_col} AS txn_id",
            "customer_id",
            "staff_id",
            "equipment_id",
            f"{date_col} AS txn_date",
            "quantity",
            f"{total_col} AS total_price",
        )

    return union_all(
        [
            align_schema(sales, "sale", "sales_id", "sales_date", "total_sales_price"),
            align_schema(hire, "hire", "hire_id", "start_date", "total_hire_price"),
        ]
    )


def filter_by_category(
    txns: DataFrame, equipment: DataFrame, category_id: int
) -> DataFrame:
    """Return the transactions whose equipment is in the given category, without join fan-out."""
    equipment_ids = (
        find_values(equipment, "category_id", [category_id])
        .select("equipment_id")
        .distinct()
    )
    return lookup_join(txns, equipment_ids, ["equipment_id"], "left_semi")


def get_category_transactions(
    clean_tables: Tables, sales_category: int = 8, hire_category: int = 14
) -> DataFrame:
    """Union the cleaned sales in ``sales_category`` with the cleaned hires in ``hire_category``."""
    return union_transactions(
        filter_by_category(
            clean_tables["sales"], clean_tables["equipment"], sales_category
        ),
        filter_by_category(
            clean_tables["hire"], clean_tables["equipment"], hire_category
        ),
    )


def filter_large_sales_in_months(
    sales: DataFrame, threshold: int = 10_000, months: Iterable[int] = SEASONS["Summer"]
) -> DataFrame:
    """Return the sales with a total above ``threshold`` in the given months of any year."""
    large_sales = sales.filter(
        f"total_sales_price > {threshold} AND {is_in('month(sales_date)', months)}"
    )
    return large_sales.select("sales_id", "sales_date", "total_sales_price")
