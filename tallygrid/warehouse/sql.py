"""DuckDB SQL reference implementations of the warehouse queries, used to test the Spark jobs.

Each query is a complete statement over the input tables. They use plain row-level joins and
standard ``NOT IN`` semantics, without the join weights, key salting and unioned fact tables that
the Spark jobs use.
"""

from tallygrid.sources.csv_sql import line_ctes
from tallygrid.warehouse.sources import ADDRESS, SOURCES
from tallygrid.warehouse.star import DIMENSIONS, FACTS, STAR_TABLES


def _ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    num_cents = f"(({numerator}) * 100)::hugeint"
    denom_cents = f"nullif((({denominator}) * 100)::hugeint, 0)"
    rounded_quotient = (
        f"(abs({num_cents}) * {2 * 10**scale} + {denom_cents}) // (2 * {denom_cents})"
    )
    return f"(sign({num_cents}) * ({rounded_quotient}))::double / {10**scale}"


def _union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def _fact_totals_subqueries(key: str, join_clause: str = "") -> tuple[str, str]:
    return (
        f"""(SELECT {key}, sum(hire_revenue) AS hr, sum(units_hired) AS hu, sum(hire_count) AS hn
             FROM fact_hire {join_clause} GROUP BY {key})""",
        f"""(SELECT {key}, sum(sales_revenue) AS sr, sum(units_sold) AS su, sum(sales_count) AS sn
             FROM fact_sales {join_clause} GROUP BY {key})""",
    )


def _left_join_fact_totals(dimension: str, key: str) -> str:
    hire_totals, sales_totals = _fact_totals_subqueries(key)
    return f"{dimension} LEFT JOIN {hire_totals} USING ({key}) LEFT JOIN {sales_totals} USING ({key})"


def _full_join_fact_totals(key: str, join_clause: str = "") -> str:
    return (
        f"{' FULL JOIN '.join(_fact_totals_subqueries(key, join_clause))} USING ({key})"
    )


_JOIN_DIM_MONTH = "JOIN dim_month USING (month_id)"
_HIRE_REVENUE = "coalesce(hr, 0)::decimal(28,2)"
_SALES_REVENUE = "coalesce(sr, 0)::decimal(28,2)"
_TOTAL_REVENUE = "(coalesce(hr, 0) + coalesce(sr, 0))::decimal(28,2)"
_REVENUE_SHARE = f"{_ratio_sql(f'100 * {_TOTAL_REVENUE}', f'sum({_TOTAL_REVENUE}) OVER ()', 1)} AS total_rev_share_pct"
_KPI_COLUMNS = f"""
    {_HIRE_REVENUE} AS hire_revenue, {_ratio_sql("hr", "hn", 2)} AS avg_hire_rev_per_txn,
    coalesce(hu, 0)::bigint AS num_equip_hired,
    {_SALES_REVENUE} AS sales_revenue, {_ratio_sql("sr", "sn", 2)} AS avg_sale_rev_per_txn,
    coalesce(su, 0)::bigint AS num_equip_sold"""

WITH_WAREHOUSE = f"""
WITH {line_ctes(ADDRESS)},
category AS (
    SELECT lookup_id AS category_id, lookup_text AS category_description
    FROM lookup_rows WHERE source_name = 'category'
),
customer_type AS (
    SELECT lookup_id AS customer_type_id, lookup_text AS description
    FROM lookup_rows WHERE source_name = 'customer_type'
),
staff AS (
    SELECT lookup_id AS staff_id, lookup_text AS branch_text,
           nullif(upper(trim(lookup_text, ' ')), '') AS company_branch
    FROM lookup_rows WHERE source_name = 'staff'
),
customer AS (FROM customer_accounts),
hire AS (FROM equipment_hires),
sales AS (FROM equipment_sales),

clean_address AS (FROM address),
clean_equipment AS (FROM equipment),
clean_staff AS (FROM staff),
clean_category AS (
    SELECT category_id,
           if(category_id = 15, 'Unknown', category_description) AS category_description
    FROM category
),
clean_customer_type AS (FROM customer_type WHERE description IS DISTINCT FROM 'business'),
clean_customer AS (SELECT DISTINCT * FROM customer WHERE customer_id IS NOT NULL),
assessed_hire AS (
    SELECT * REPLACE (
        CASE WHEN end_date = start_date
             THEN try_cast(floor(unit_hire_price::decimal(38,2) * quantity * 0.5) AS decimal(18,2))
             WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND quantity IS NOT NULL
                  AND unit_hire_price IS NOT NULL AND total_hire_price IS NOT NULL
             THEN try_cast(unit_hire_price::decimal(38,2) * quantity * (end_date - start_date)
                           AS decimal(18,2))
             ELSE total_hire_price END AS total_hire_price),
        total_hire_price AS raw_total,
        CASE WHEN customer_id NOT IN (SELECT customer_id FROM clean_customer)
             THEN 'unknown_customer'
             WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff'
             WHEN end_date < start_date THEN 'reversed' END AS drop_reason
    FROM hire
),
clean_hire AS (FROM assessed_hire WHERE drop_reason IS NULL),
assessed_sales AS (
    SELECT * REPLACE (
        CASE WHEN unit_sales_price IS NULL OR quantity IS NULL OR total_sales_price IS NULL
             THEN total_sales_price
             ELSE try_cast(unit_sales_price::decimal(38,2) * quantity AS decimal(18,2))
        END AS total_sales_price)
    FROM (SELECT * REPLACE (try_cast(abs(quantity::bigint) AS int) AS quantity),
                 quantity AS raw_quantity, total_sales_price AS raw_total FROM sales)
),
clean_sales AS (FROM assessed_sales WHERE sales_id IS DISTINCT FROM 152),
banded_sales AS (
    SELECT *, CASE WHEN total_sales_price > 10000 THEN 'HIGH'
                   WHEN total_sales_price >= 5000 THEN 'MED' ELSE 'LOW' END AS price_scale
    FROM clean_sales WHERE total_sales_price > 0
),
transactions AS (
    SELECT 'sale' AS kind, sales_id AS txn_id, customer_id, staff_id, equipment_id,
           sales_date AS txn_date, quantity, total_sales_price AS total_price
    FROM clean_sales
    UNION ALL
    SELECT 'hire', hire_id, customer_id, staff_id, equipment_id, start_date, quantity,
           total_hire_price
    FROM clean_hire
),

dim_month AS (
    SELECT DISTINCT strftime(txn_date, '%Y%m')::int AS month_id, year(txn_date)::int AS year,
           coalesce(['Summer', 'Autumn', 'Winter', 'Spring'][month(txn_date) % 12 // 3 + 1],
                    'Winter') AS season
    FROM transactions
),
dim_category AS (
    SELECT DISTINCT category_id, nullif(trim(category_description, ' '), '') AS category_description
    FROM clean_category
),
dim_customer_type AS (
    SELECT DISTINCT customer_type_id, nullif(trim(description, ' '), '') AS description
    FROM clean_customer_type
),
dim_branch AS (SELECT DISTINCT company_branch FROM staff WHERE branch_text != ''),
dim_price_scale(price_scale, scale_desc) AS (
    VALUES ('LOW', 'Total sales price < 5,000'), ('MED', 'Total sales price 5,000–10,000'),
           ('HIGH', 'Total sales price > 10,000')
),
fact_sales AS (
    SELECT strftime(sales_date, '%Y%m')::int AS month_id, company_branch, category_id,
           customer_type_id, price_scale, sum(total_sales_price)::decimal(28,2) AS sales_revenue,
           sum(quantity)::bigint AS units_sold, count(*) AS sales_count
    FROM banded_sales JOIN staff USING (staff_id) JOIN equipment USING (equipment_id)
         JOIN clean_customer USING (customer_id)
    WHERE sales_id IS NOT NULL GROUP BY ALL
),
placed_hire AS (
    SELECT *, strftime(start_date, '%Y%m')::int AS month_id
    FROM clean_hire JOIN staff USING (staff_id) JOIN equipment USING (equipment_id)
         JOIN clean_customer USING (customer_id)
    WHERE total_hire_price > 0
),
fact_hire AS (
    SELECT month_id, company_branch, category_id, customer_type_id,
           sum(total_hire_price)::decimal(28,2) AS hire_revenue,
           sum(quantity)::bigint AS units_hired, count(*) AS hire_count
    FROM placed_hire GROUP BY ALL
),

kpi_overall AS (
    SELECT sum(hire_revenue)::decimal(28,2) AS total_hire_revenue,
           sum(sales_revenue)::decimal(28,2) AS total_sales_revenue,
           sum(units_hired)::bigint AS num_equip_hired, sum(units_sold)::bigint AS num_equip_sold,
           sum(hire_revenue) / sum(hire_count) AS avg_hire_rev_per_txn,
           sum(sales_revenue) / sum(sales_count) AS avg_sale_rev_per_txn
    FROM (FROM fact_hire UNION ALL BY NAME FROM fact_sales)
),
kpi_by_month AS (
    SELECT month_id, year, season, {_KPI_COLUMNS}
    FROM {_left_join_fact_totals("dim_month", "month_id")} WHERE month_id BETWEEN 201804 AND 202012
),
kpi_by_season AS (SELECT season, {_KPI_COLUMNS}, {_REVENUE_SHARE} FROM {_full_join_fact_totals("season", _JOIN_DIM_MONTH)}),
kpi_by_branch AS (
    SELECT company_branch, {_HIRE_REVENUE} AS hire_revenue, {_SALES_REVENUE} AS sales_revenue,
           {_TOTAL_REVENUE} AS total_revenue, {_ratio_sql("hr", "hn", 2)} AS avg_hire_rev_per_txn,
           {_ratio_sql("sr", "sn", 2)} AS avg_sale_rev_per_txn
    FROM {_full_join_fact_totals("company_branch")}
),
kpi_by_category AS (
    SELECT category_id, category_description, {_KPI_COLUMNS}, {_REVENUE_SHARE}
    FROM {_left_join_fact_totals("dim_category", "category_id")}
),
kpi_by_customer_type AS (
    SELECT customer_type_id, description AS customer_type, {_KPI_COLUMNS}
    FROM {_left_join_fact_totals("dim_customer_type", "customer_type_id")}
),
kpi_by_price_scale AS (
    SELECT price_scale, {_SALES_REVENUE} AS sales_revenue, sn::bigint AS sales_txn,
           {_ratio_sql("sr", "sn", 2)} AS avg_sale_rev_per_txn,
           {_ratio_sql("100 * sr", "sum(sr) OVER ()", 1)} AS rev_share_pct
    FROM {_fact_totals_subqueries("price_scale")[1]}
),
revenue_yoy AS (
    SELECT * EXCLUDE before, (total_rev - before)::decimal(28,2) AS yoy_change,
           {_ratio_sql("100 * (total_rev - before)", "before", 1)} AS yoy_growth_pct
    FROM (SELECT year, {_HIRE_REVENUE} AS hire_rev, {_SALES_REVENUE} AS sales_rev,
                 {_TOTAL_REVENUE} AS total_rev, lag({_TOTAL_REVENUE}) OVER (ORDER BY year) AS before
          FROM {_full_join_fact_totals("year", _JOIN_DIM_MONTH)})
),
year_activity AS (
    SELECT 2020 AS year, count(*) AS sales_cells,
           count(*) FILTER (price_scale = 'HIGH') AS high_sales_cells,
           sum(units_sold)::bigint AS units_sold,
           (SELECT sum(units_hired)::bigint FROM fact_hire WHERE month_id // 100 = 2020)
               AS units_hired
    FROM fact_sales WHERE month_id // 100 = 2020
)
"""

# Audits

DUPLICATE_KEYS = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS table_name, {name}_id AS key_value, count(*) AS row_count
        FROM {name} GROUP BY ALL HAVING row_count > 1"""
    for name in ("customer", "address", "equipment", "sales")
)

MISSING_VALUES = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name,
               count(*) - count({column}) AS null_rows, count(*) AS total_rows FROM {name}"""
    for name, column in (
        ("customer", "customer_id"),
        ("address", "address_id"),
        ("address", "postcode"),
        ("equipment", "equipment_id"),
        ("hire", "hire_id"),
        ("sales", "sales_id"),
    )
)

ORPHAN_REFERENCES = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS child_table, '{key}' AS child_column, {name}_id AS child_id,
               {key} AS missing_id, EXISTS (FROM clean_{parent} p WHERE p.{key} IS NULL) AS masked
        FROM {name} ANTI JOIN clean_{parent} USING ({key})
        WHERE {key} IS NOT NULL OR NOT EXISTS (FROM clean_{parent})"""
    for name, spec in SOURCES.items()
    for key, parent in spec.links.items()
)

PLACEHOLDER_CATEGORIES = f"""{WITH_WAREHOUSE}
SELECT DISTINCT category_id,
       (SELECT count(*) FROM equipment e WHERE e.category_id = c.category_id) AS ref_cnt
FROM category c WHERE category_description = 'null'"""

VALUE_DOMAINS = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{column}' AS column_name, {column} AS column_value, count(*) AS row_count
        FROM {name} GROUP BY {column}"""
    for column, name in (
        ("gender", "customer"),
        ("suburb", "address"),
        ("equipment_name", "equipment"),
    )
)

SUSPECT_CUSTOMER_ROWS = """
SELECT *, count(*) OVER same_id > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM customer_accounts GROUP BY ALL)
WHERE customer_id IS NOT NULL
WINDOW same_id AS (PARTITION BY customer_id)
QUALIFY sum(copies) OVER same_id > 1 OR customer_id = 52"""

SUSPECT_SALE_ROWS = """
SELECT *, count(*) OVER same_id > 1 AS conflicting
FROM (SELECT * EXCLUDE recorded_at, count(*) AS copies FROM equipment_sales GROUP BY ALL)
WHERE sales_id IS NOT NULL
WINDOW same_id AS (PARTITION BY sales_id)
QUALIFY sum(copies) OVER same_id > 1 OR sales_id IN (151, 152)"""

HIRE_RULE_VIOLATIONS = """
SELECT hire_id, start_date, end_date, total_hire_price,
       try_cast(unit_hire_price::decimal(38,2) * quantity * (end_date - start_date)
                AS decimal(18,2)) AS expected_total,
       coalesce(expected_total != total_hire_price, false) AS price_mismatch,
       coalesce(start_date > end_date, false) AS reversed,
       coalesce(start_date = end_date, false) AS same_day
FROM equipment_hires WHERE price_mismatch OR reversed OR same_day"""

SALE_RULE_VIOLATIONS = """
SELECT sales_id, quantity, unit_sales_price, total_sales_price,
       try_cast(unit_sales_price::decimal(38,2) * quantity AS decimal(18,2)) AS expected_total,
       coalesce(expected_total != total_sales_price, false) AS price_mismatch,
       coalesce(quantity < 0, false) AS negative_quantity
FROM equipment_sales WHERE price_mismatch OR negative_quantity"""

REVENUE_RECONCILIATION = f"""{WITH_WAREHOUSE},
traced AS (
    SELECT *, (SELECT count(*) FROM staff p WHERE p.staff_id = t.staff_id)
            * (SELECT count(*) FROM equipment p WHERE p.equipment_id = t.equipment_id)
            * (SELECT count(*) FROM clean_customer p WHERE p.customer_id = t.customer_id) AS n
    FROM (SELECT 'sale' AS kind, staff_id, equipment_id, customer_id, raw_total,
                 total_sales_price AS total, sales_id = 152 AS removed, sales_id IS NULL AS no_id
          FROM assessed_sales
          UNION ALL
          SELECT 'hire', staff_id, equipment_id, customer_id, raw_total, total_hire_price,
                 drop_reason IS NOT NULL, false
          FROM assessed_hire) t
)
SELECT kind, outcome, count(*) AS source_rows,
       coalesce(sum(raw_total), 0)::decimal(28,2) AS raw_total,
       coalesce(sum(total) FILTER (outcome != 'removed'), 0)::decimal(28,2) AS clean_total,
       coalesce(sum(total::decimal(38,2) * n) FILTER (outcome IN ('counted', 'multiplied')),
                0)::decimal(28,2) AS fact_revenue
FROM (SELECT *, CASE WHEN removed THEN 'removed' WHEN coalesce(total, 0) <= 0 THEN 'not_positive'
                     WHEN no_id THEN 'no_id' WHEN n = 0 THEN 'unmatched'
                     WHEN n = 1 THEN 'counted' ELSE 'multiplied' END AS outcome FROM traced)
GROUP BY kind, outcome"""

# Cleaned sources

CLEAN_CUSTOMERS = f"{WITH_WAREHOUSE} FROM clean_customer"

CLEAN_HIRES = f"""{WITH_WAREHOUSE}
SELECT * EXCLUDE (recorded_at, raw_total, drop_reason) FROM clean_hire"""

CLEAN_SALES = f"""{WITH_WAREHOUSE}
SELECT * EXCLUDE (recorded_at, raw_quantity, raw_total) FROM clean_sales"""

SALES_WITH_SCALE = f"""{WITH_WAREHOUSE}
SELECT * EXCLUDE (recorded_at, raw_quantity, raw_total) FROM banded_sales"""

_CHANGED_ROWS = {
    "category": """category WHERE category_id = 15
                              AND category_description IS DISTINCT FROM 'Unknown'""",
    "hire": "clean_hire WHERE total_hire_price IS DISTINCT FROM raw_total",
    "sales": """clean_sales WHERE total_sales_price IS DISTINCT FROM raw_total
                               OR quantity IS DISTINCT FROM raw_quantity""",
}

CLEANING_COUNTS = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
               (SELECT count(*) FROM clean_{name}) AS rows_out,
               (SELECT count(*) FROM {_CHANGED_ROWS.get(name, "range(0)")}) AS rows_changed"""
    for name in SOURCES
)

CURRENT_SALES = """
FROM equipment_sales WHERE sales_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sales_id
    ORDER BY recorded_at DESC, total_sales_price DESC, quantity DESC, unit_sales_price DESC,
             sales_date DESC, customer_id DESC, staff_id DESC, equipment_id DESC)"""

HIRE_OUTCOMES = f"""{WITH_WAREHOUSE}
SELECT strftime(recorded_at, '%Y%m')::int AS recorded_month,
       coalesce(drop_reason, if(total_hire_price IS DISTINCT FROM h.raw_total,
                                'repriced', 'unchanged')) AS outcome,
       count(*) AS row_count, coalesce(sum(h.raw_total), 0)::decimal(28,2) AS raw_total,
       coalesce(sum(total_hire_price) FILTER (drop_reason IS NULL), 0)::decimal(28,2) AS clean_total
FROM assessed_hire h GROUP BY 1, 2"""

DAILY_REVENUE = f"""{WITH_WAREHOUSE},
received AS (
    SELECT sales_date AS business_date, staff_id, total_sales_price AS sold, NULL AS hired
    FROM (SELECT DISTINCT * FROM clean_sales)
    UNION ALL
    SELECT start_date, staff_id, NULL, total_hire_price FROM (SELECT DISTINCT * FROM clean_hire)
)
SELECT business_date, company_branch,
       coalesce(sum(sold), 0)::decimal(28,2) AS sales_revenue, count(sold) AS sales_count,
       coalesce(sum(hired), 0)::decimal(28,2) AS hire_revenue, count(hired) AS hire_count
FROM received
     LEFT JOIN (SELECT staff_id, min(company_branch) AS company_branch FROM staff GROUP BY ALL)
     USING (staff_id)
WHERE coalesce(sold, hired) > 0 AND business_date IS NOT NULL GROUP BY ALL"""

# Star schema

DIM_MONTH = f"{WITH_WAREHOUSE} FROM dim_month"
FACT_SALES = f"{WITH_WAREHOUSE} FROM fact_sales"
FACT_HIRE = f"{WITH_WAREHOUSE} FROM fact_hire"

LABEL_DIMENSIONS = f"""{WITH_WAREHOUSE}
SELECT 'dim_category' AS table_name, category_id::text AS member_key,
       category_description AS description FROM dim_category
UNION ALL SELECT 'dim_customer_type', customer_type_id::text, description FROM dim_customer_type
UNION ALL SELECT 'dim_branch', company_branch, NULL FROM dim_branch
UNION ALL SELECT 'dim_price_scale', price_scale, scale_desc FROM dim_price_scale"""

STAR_KEY_VIOLATIONS = WITH_WAREHOUSE + _union_all(
    [
        f"""SELECT '{spec.name}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name,
                   {key}::text AS key_value, count(*) AS row_count
            FROM {spec.name} GROUP BY {key} HAVING row_count > 1 OR {key} IS NULL"""
        for spec in DIMENSIONS
        for key in spec.key
    ]
    + [
        f"""SELECT '{spec.name}', 'foreign_key', '{key}', {key}::text, count(*)
            FROM {spec.name} ANTI JOIN {parent} USING ({key})
            WHERE {key} IS NOT NULL GROUP BY {key}"""
        for spec in FACTS
        for key, parent in spec.links.items()
    ]
)


def _orphan_key_predicate(foreign_keys: dict[str, str]) -> str:
    return " OR ".join(
        f"f.{key} IS NOT NULL AND NOT EXISTS (FROM {parent} d WHERE d.{key} = f.{key})"
        for key, parent in foreign_keys.items()
    )


STAR_SUMMARY = WITH_WAREHOUSE + _union_all(
    [
        f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count,
                   count(*) FILTER (sharing != 1) AS bad_key_rows, 0::bigint AS orphan_rows
            FROM (SELECT count({key}) OVER (PARTITION BY {key}) AS sharing FROM {spec.name})"""
        for spec in DIMENSIONS
        for key in spec.key
    ]
    + [
        f"""SELECT '{spec.name}', count(*), 0, count(*) FILTER (orphan)
            FROM (SELECT {_orphan_key_predicate(spec.links)} AS orphan FROM {spec.name} f)"""
        for spec in FACTS
    ]
)

COLUMN_PROFILE = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS column_position,
               '{data_type}' AS data_type, count(*) - count({column}) AS null_rows,
               {f"max(strlen({column}))" if data_type == "string" else "NULL"}::int AS max_bytes
        FROM {name}"""
    for name, spec in STAR_TABLES.items()
    for position, (column, data_type) in enumerate(spec.columns.items(), start=1)
)

# Reports

KPI_OVERALL = f"{WITH_WAREHOUSE} FROM kpi_overall"
KPI_BY_MONTH = f"{WITH_WAREHOUSE} FROM kpi_by_month ORDER BY month_id"
KPI_BY_SEASON = f"{WITH_WAREHOUSE} FROM kpi_by_season ORDER BY season"
KPI_BY_BRANCH = (
    f"{WITH_WAREHOUSE} FROM kpi_by_branch ORDER BY total_revenue DESC, company_branch"
)
KPI_BY_CATEGORY = f"""{WITH_WAREHOUSE}
FROM kpi_by_category ORDER BY total_rev_share_pct DESC, category_id, category_description"""
KPI_BY_CUSTOMER_TYPE = f"""{WITH_WAREHOUSE}
FROM kpi_by_customer_type ORDER BY customer_type, customer_type_id"""
KPI_BY_PRICE_SCALE = f"""{WITH_WAREHOUSE}
FROM kpi_by_price_scale ORDER BY list_position(['LOW', 'MED', 'HIGH'], price_scale)"""
REVENUE_YOY = f"{WITH_WAREHOUSE} FROM revenue_yoy ORDER BY year"
YEAR_ACTIVITY = f"{WITH_WAREHOUSE} FROM year_activity"

CONTROL_TOTALS = WITH_WAREHOUSE + _union_all(
    f"""SELECT '{name}' AS report_name, count(*) AS row_count,
               sum({hire_expr})::decimal(28,2) AS hire_revenue,
               sum({sales_expr})::decimal(28,2) AS sales_revenue FROM {name}"""
    for name, hire_expr, sales_expr in (
        ("kpi_overall", "total_hire_revenue", "total_sales_revenue"),
        ("kpi_by_month", "hire_revenue", "sales_revenue"),
        ("kpi_by_season", "hire_revenue", "sales_revenue"),
        ("kpi_by_branch", "hire_revenue", "sales_revenue"),
        ("kpi_by_category", "hire_revenue", "sales_revenue"),
        ("kpi_by_customer_type", "hire_revenue", "sales_revenue"),
        ("kpi_by_price_scale", "NULL::int", "sales_revenue"),
        ("revenue_yoy", "hire_rev", "sales_rev"),
        ("year_activity", "NULL::int", "NULL::int"),
    )
)

REVENUE_CUBE = f"""{WITH_WAREHOUSE}
SELECT grouping(year, season, company_branch, category_id, customer_type_id)::int AS rollup_mask,
       year, season, company_branch, category_id, customer_type_id,
       coalesce(sum(hire_revenue), 0)::decimal(28,2) AS hire_revenue,
       coalesce(sum(units_hired), 0)::bigint AS units_hired,
       coalesce(sum(hire_count), 0)::bigint AS hire_count,
       coalesce(sum(sales_revenue), 0)::decimal(28,2) AS sales_revenue,
       coalesce(sum(units_sold), 0)::bigint AS units_sold,
       coalesce(sum(sales_count), 0)::bigint AS sales_count
FROM (FROM fact_hire UNION ALL BY NAME FROM fact_sales) LEFT JOIN dim_month USING (month_id)
GROUP BY CUBE (year, season, company_branch, category_id, customer_type_id)
HAVING count(*) > 0"""

STAR_SLICES = f"""{WITH_WAREHOUSE},
dated_sales AS (FROM fact_sales NATURAL JOIN dim_month),
typed_hires AS (FROM fact_hire NATURAL JOIN dim_customer_type),
private_hires AS (
    FROM typed_hires NATURAL JOIN dim_category WHERE contains(upper(description), 'INDIVIDUAL')
)
SELECT 'sales_jan_2020' AS question, sum(sales_revenue)::double AS answer
    FROM fact_sales WHERE month_id = 202001
UNION ALL SELECT 'units_sold_winter_2018', sum(units_sold)
    FROM dated_sales WHERE (season, year) = ('Winter', 2018)
UNION ALL SELECT 'units_hired_business', sum(units_hired)
    FROM typed_hires WHERE contains(upper(description), 'BUSINESS')
UNION ALL SELECT 'hire_revenue_branch', sum(hire_revenue) FILTER (company_branch = 'CLAYTON')
    FROM fact_hire
UNION ALL SELECT 'trailers_hired_summer', sum(units_hired) FILTER (season = 'Summer')
    FROM private_hires NATURAL JOIN dim_month WHERE upper(category_description) = 'TRAILERS'
UNION ALL SELECT 'avg_sale_lighting_2019', sum(sales_revenue) / sum(sales_count)
    FROM dated_sales NATURAL JOIN dim_category
    WHERE upper(category_description) = 'LIGHTING' AND year = 2019
UNION ALL SELECT 'avg_hire_vehicles_individual', sum(hire_revenue) / sum(hire_count)
    FROM private_hires WHERE upper(category_description) = 'VEHICLES'
UNION ALL SELECT 'high_sales_summer', sum(sales_revenue)
    FROM dated_sales WHERE (price_scale, season) = ('HIGH', 'Summer')"""

CATEGORY_TRANSACTIONS = f"""{WITH_WAREHOUSE}
FROM transactions t
SEMI JOIN equipment e
     ON e.equipment_id = t.equipment_id AND category_id = if(kind = 'sale', 8, 14)"""

LARGE_SUMMER_SALES = f"""{WITH_WAREHOUSE}
SELECT sales_id, sales_date, total_sales_price
FROM banded_sales WHERE price_scale = 'HIGH' AND month(sales_date) % 12 < 3"""

PEAK_DEMAND = f"""{WITH_WAREHOUSE}
SELECT equipment_id, sum(hires)::bigint AS hire_count, sum(units)::bigint AS unit_days,
       count(*) AS days_out, max(units)::bigint AS peak_units,
       first(day ORDER BY units DESC, day) AS peak_date
FROM (SELECT equipment_id, start_date + n::int AS day, sum(quantity) AS units,
             count(*) FILTER (n = 0) AS hires
      FROM (SELECT *, unnest(range(greatest(end_date - start_date, 1))) AS n FROM clean_hire
            WHERE equipment_id IS NOT NULL AND end_date - start_date IS NOT NULL AND quantity > 0)
      GROUP BY ALL)
GROUP BY equipment_id"""
