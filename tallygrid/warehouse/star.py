"""Star schema with five dimensions and monthly sales and hire fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.dates import (
    in_month_range,
    to_month_key,
    season_from_month_key,
    year_from_month_key,
)
from tallygrid.functions.numbers import REVENUE_TYPE, as_revenue
from tallygrid.functions.sql import any_of, case_when, literal
from tallygrid.functions.text import trim_label, normalise_label
from tallygrid.operators import quality
from tallygrid.operators.frames import (
    add_up,
    aggregate,
    extend_without_inlining,
    extend,
    literal_table,
    union_all,
)
from tallygrid.operators.joins import HotKeySample, lookup_join
from tallygrid.operators.repair import drop_null_keys
from tallygrid.sources.specs import TableSpec, index_by_name
from tallygrid.sources.tables import LazyTables, Tables
from tallygrid.warehouse.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_sources,
    repair_hires,
)

DIM_MONTH = TableSpec(
    "dim_month",
    {"month_id": "int", "year": "int", "season": "string"},
    key=("month_id",),
)
DIM_CATEGORY = TableSpec(
    "dim_category",
    {"category_id": "bigint", "category_description": "string"},
    key=("category_id",),
)
DIM_BRANCH = TableSpec(
    "dim_branch", {"company_branch": "string"}, key=("company_branch",)
)
DIM_CUSTOMER_TYPE = TableSpec(
    "dim_customer_type",
    {"customer_type_id": "bigint", "description": "string"},
    key=("customer_type_id",),
)
DIM_PRICE_SCALE = TableSpec(
    "dim_price_scale",
    {"price_scale": "string", "scale_desc": "string"},
    key=("price_scale",),
)

_GRAIN_COLUMNS = {
    "month_id": "int",
    "company_branch": "string",
    "category_id": "bigint",
    "customer_type_id": "bigint",
}
_GRAIN_FOREIGN_KEYS = {
    "month_id": "dim_month",
    "company_branch": "dim_branch",
    "category_id": "dim_category",
    "customer_type_id": "dim_customer_type",
}
FACT_SALES = TableSpec(
    "fact_sales",
    {
        **_GRAIN_COLUMNS,
        "price_scale": "string",
        "sales_revenue": REVENUE_TYPE,
        "units_sold": "bigint",
        "sales_count": "bigint",
    },
    key=(*_GRAIN_COLUMNS, "price_scale"),
    links={**_GRAIN_FOREIGN_KEYS, "price_scale": "dim_price_scale"},
)
FACT_HIRE = TableSpec(
    "fact_hire",
    {
        **_GRAIN_COLUMNS,
        "hire_revenue": REVENUE_TYPE,
        "units_hired": "bigint",
        "hire_count": "bigint",
    },
    key=tuple(_GRAIN_COLUMNS),
    links=_GRAIN_FOREIGN_KEYS,
)

LABEL_DIMENSIONS = (DIM_CATEGORY, DIM_BRANCH, DIM_CUSTOMER_TYPE, DIM_PRICE_SCALE)
DIMENSIONS = (DIM_MONTH, *LABEL_DIMENSIONS)
FACTS = (FACT_SALES, FACT_HIRE)
STAR_TABLES = index_by_name(*DIMENSIONS, *FACTS)


@dataclass(frozen=True)
class PriceBands:
    """Price band thresholds: totals from ``low`` to ``high`` inclusive are MED, others LOW or HIGH."""

    low: int = 5_000
    high: int = 10_000

    def band_of(self, total: str) -> str:
        """Return a SQL expression that maps a total to its price band."""
        conditions = {"LOW": f"{total} < {self.low}", "MED": f"{total} <= {self.high}"}
        return case_when(conditions, otherwise="HIGH")

    def descriptions(self) -> dict[str, str]:
        """Return the description of each band, in ascending price order."""
        return {
            "LOW": f"Total sales price < {self.low:,}",
            "MED": f"Total sales price {self.low:,}–{self.high:,}",
            "HIGH": f"Total sales price > {self.high:,}",
        }


DEFAULT_BANDS = PriceBands()


def build_star(
    spark: SparkSession, clean_tables: Tables, bands: PriceBands = DEFAULT_BANDS
) -> LazyTables:
    """Lazily build the seven star schema tables from cleaned sources."""
    lookups = build_grain_lookups(clean_tables)
    return LazyTables(
        dim_month=lambda: dim_month(clean_tables["sales"], clean_tables["hire"]),
        dim_category=lambda: _build_label_dimension(
            clean_tables["category"], DIM_CATEGORY
        ),
        dim_branch=lambda: build_dim_branch(clean_tables["staff"]),
        dim_customer_type=lambda: _build_label_dimension(
            clean_tables["customer_type"], DIM_CUSTOMER_TYPE
        ),
        dim_price_scale=lambda: build_dim_price_scale(spark, bands),
        fact_sales=lambda: fact_sales(clean_tables["sales"], lookups, bands),
        fact_hire=lambda: fact_hire(clean_tables["hire"], lookups),
    )


def build_star_from_raw(
    spark: SparkSession,
    raw_tables: Tables,
    rules: CleaningRules = DEFAULT_RULES,
    bands: PriceBands = DEFAULT_BANDS,
    roll_up: bool = True,
    months: tuple[int, int] | None = None,
) -> Tables:
    """Build the star schema directly from raw sources, for ad hoc queries that need no stored copy.

    The hire fact skips the orphan check because its inner joins already drop orphaned rows.

    Args:
        roll_up: If false, leave the facts at one row per transaction and grain key. A report that
            only sums the measures gets the same result with one less shuffle.
        months: Inclusive range of month keys to read. Other months are filtered out at the source.
    """
    raw_tables = _filter_month_range(raw_tables, *months) if months else raw_tables
    clean_tables = clean_sources(raw_tables, rules)
    lookups = build_grain_lookups(clean_tables)

    def build_fact(spec: TableSpec, fact_rows: DataFrame) -> DataFrame:
        return add_up(spec, fact_rows) if roll_up else fact_rows

    return build_star(spark, clean_tables, bands) | LazyTables(
        fact_sales=lambda: build_fact(
            FACT_SALES, _build_sales_fact_rows(clean_tables["sales"], lookups, bands)
        ),
        fact_hire=lambda: build_fact(
            FACT_HIRE,
            _build_hire_fact_rows(repair_hires(raw_tables["hire"], rules), lookups),
        ),
    )


def _filter_month_range(raw_tables: Tables, start_month: int, end_month: int) -> Tables:
    filtered_tables = LazyTables(
        sales=lambda: raw_tables["sales"].filter(
            in_month_range("sales_date", start_month, end_month)
        ),
        hire=lambda: raw_tables["hire"].filter(
            in_month_range("start_date", start_month, end_month)
        ),
    )
    return LazyTables() | raw_tables | filtered_tables


def dim_month(sales: DataFrame, hire: DataFrame) -> DataFrame:
    """Build the month dimension from sale dates and hire start dates.

    Null dates produce a member with a null key and season Winter, which the primary key check reports.
    """
    months = sales.selectExpr(f"{to_month_key('sales_date')} AS month_id").union(
        hire.selectExpr(to_month_key("start_date"))
    )
    return extend(
        months.distinct(),
        year=year_from_month_key("month_id"),
        season=season_from_month_key("month_id", undated="Winter"),
    )


def build_dim_branch(staff: DataFrame) -> DataFrame:
    """Build the branch dimension from staff records. A name of only spaces produces a null key."""
    staff_with_branch = staff.filter("company_branch != ''")
    return staff_with_branch.selectExpr(
        f"{normalise_label('company_branch')} AS company_branch"
    ).distinct()


def build_dim_price_scale(
    spark: SparkSession, bands: PriceBands = DEFAULT_BANDS
) -> DataFrame:
    """Build the price scale dimension, with one row for each of the three bands."""
    return literal_table(
        spark, DIM_PRICE_SCALE.columns, list(bands.descriptions().items())
    )


def _build_label_dimension(source: DataFrame, spec: TableSpec) -> DataFrame:
    key, label = spec.columns
    return source.selectExpr(key, f"{trim_label(label)} AS {label}").distinct()


def union_dimension_members(star: Tables) -> DataFrame:
    """Union the members of the four label dimensions, casting their keys to strings."""
    return union_all(
        star[spec.name].selectExpr(
            f"{literal(spec.name)} AS table_name",
            f"string({spec.key[0]}) AS member_key",
            *(
                f"{label} AS description"
                for label in spec.columns
                if label not in spec.key
            ),
        )
        for spec in LABEL_DIMENSIONS
    )


def add_price_scale(sales: DataFrame, bands: PriceBands = DEFAULT_BANDS) -> DataFrame:
    """Filter to sales with a positive total and add the ``price_scale`` column."""
    positive_sales = _filter_positive_total(sales, "total_sales_price")
    return extend(positive_sales, price_scale=bands.band_of("total_sales_price"))


def _filter_positive_total(transactions: DataFrame, total: str) -> DataFrame:
    """Filter to positive totals without Spark re-evaluating the decimal arithmetic that repaired them."""
    positive_df = extend_without_inlining(transactions, _total=total).filter(
        "_total > 0"
    )
    return positive_df.selectExpr(
        *(f"_total AS {c}" if c == total else c for c in transactions.columns)
    )


def build_grain_lookups(clean_tables: Tables) -> Tables:
    """Build lookups from transaction foreign keys to grain attributes, indexed by join key.

    A transaction counts once per matching parent row. Duplicate parent rows are therefore
    aggregated into a weight that multiplies the measures instead of fanning out the join.
    """

    def build_weighted_lookup(
        parent: str, attribute: str, value_expr: str | None = None
    ) -> DataFrame:
        key = f"{parent}_id"
        parent_df = clean_tables[parent].selectExpr(
            key, f"{value_expr or attribute} AS {attribute}"
        )
        return aggregate(parent_df, [key, attribute], **{f"{key}_rows": "count(*)"})

    return LazyTables(
        staff_id=lambda: build_weighted_lookup(
            "staff", "company_branch", normalise_label("company_branch")
        ),
        equipment_id=lambda: build_weighted_lookup("equipment", "category_id"),
        customer_id=lambda: build_weighted_lookup("customer", "customer_type_id"),
    )


def fact_sales(
    sales: DataFrame, lookups: Tables, bands: PriceBands = DEFAULT_BANDS
) -> DataFrame:
    """Aggregate revenue, units and count for cleaned sales with a non-null id and a positive total."""
    return add_up(FACT_SALES, _build_sales_fact_rows(sales, lookups, bands))


def fact_hire(hire: DataFrame, lookups: Tables) -> DataFrame:
    """Aggregate revenue, units and count by start month for cleaned hires with a positive total."""
    return add_up(FACT_HIRE, _build_hire_fact_rows(hire, lookups))


def _build_sales_fact_rows(
    sales: DataFrame, lookups: Tables, bands: PriceBands
) -> DataFrame:
    valid_sales = add_price_scale(drop_null_keys(sales, "sales_id"), bands)
    return _build_fact_rows(
        valid_sales, lookups, FACT_SALES, day="sales_date", total="total_sales_price"
    )


def _build_hire_fact_rows(hire: DataFrame, lookups: Tables) -> DataFrame:
    valid_hires = _filter_positive_total(hire, "total_hire_price")
    return _build_fact_rows(
        valid_hires, lookups, FACT_HIRE, day="start_date", total="total_hire_price"
    )


def _build_fact_rows(
    transactions: DataFrame, lookups: Tables, spec: TableSpec, day: str, total: str
) -> DataFrame:
    """Join transactions to the lookups and project them onto the fact schema, without aggregating."""
    joined_df = transactions
    hot_key_sample = HotKeySample(transactions, *([key] for key in lookups))
    for key, lookup in lookups.items():
        joined_df = lookup_join(joined_df, lookup, [key], keys_from=hot_key_sample)
    weight = "(" + " * ".join(f"{key}_rows" for key in lookups) + ")"
    revenue_col, units_col, count_col = (
        name for name in spec.columns if name not in spec.key
    )
    derived_exprs = {
        "month_id": to_month_key(day),
        revenue_col: as_revenue(f"if({weight} = 1, {total}, {total} * {weight})"),
        units_col: f"quantity * {weight}",
        count_col: weight,
    }
    return joined_df.selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in spec.columns)
    )


def key_violations(star: Tables) -> DataFrame:
    """Return the key values that violate any of the five primary key or nine foreign key constraints."""
    violations = [
        quality.check_primary_key(star[spec.name], spec.key).selectExpr(
            f"{literal(spec.name)} AS table_name",
            "'primary_key' AS rule",
            f"{literal(spec.key[0])} AS column_name",
            f"string({spec.key[0]}) AS key_value",
            "row_count",
        )
        for spec in DIMENSIONS
    ]
    for spec in FACTS:
        map_entries = (
            f"'{key}', if({_orphan_predicate(key)}, string({key}), NULL)"
            for key in spec.links
        )
        orphan_keys = _join_dimension_keys(star, spec).selectExpr(
            f"explode(map({', '.join(map_entries)})) AS (column_name, key_value)"
        )
        orphan_counts = quality.value_counts(
            orphan_keys.filter("key_value IS NOT NULL"), orphan_keys.columns
        )
        violations.append(
            extend(orphan_counts, table_name=literal(spec.name), rule="'foreign_key'")
        )
    return union_all(violations)


def summarize_star(
    spark: SparkSession, star: Tables, violations: DataFrame
) -> DataFrame:
    """Count each table's total rows, rows with an invalid primary key and rows with an unmatched foreign key."""
    count_specs = []
    for spec in DIMENSIONS:
        bad_keys = quality.find_values(violations, "table_name", [spec.name])
        count_specs.append((spec.name, star[spec.name], {"row_count": "1"}))
        count_specs.append((spec.name, bad_keys, {"bad_key_rows": "row_count"}))
    for spec in FACTS:
        counters = {
            "row_count": "1",
            "orphan_rows": any_of(map(_orphan_predicate, spec.links)),
        }
        count_specs.append((spec.name, _join_dimension_keys(star, spec), counters))
    return quality.compute_control_counts(spark, count_specs)


def _join_dimension_keys(star: Tables, spec: TableSpec) -> DataFrame:
    fact_df = star[spec.name]
    hot_key_sample = HotKeySample(fact_df, *([key] for key in spec.links))
    for key, dimension in spec.links.items():
        fact_df = quality.flag_matched_keys(
            fact_df, star[dimension], key, f"{key}_known", hot_key_sample
        )
    return fact_df


def _orphan_predicate(key: str) -> str:
    return f"{key} IS NOT NULL AND {key}_known IS NULL"
