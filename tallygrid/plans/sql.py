"""DuckDB reference SQL that computes the published answers from the raw tables, for tests."""

from tallygrid.transit.sql import DISTANCE_BANDS, WITH_STUDY
from tallygrid.warehouse.sql import WITH_WAREHOUSE

PUBLISHED_ANSWERS = f"""
SELECT question, argument, label, answer::decimal(28,2) AS answer FROM (
    ({WITH_WAREHOUSE}
     SELECT 'sales_in_month', '202001', NULL, sum(sales_revenue)
     FROM fact_sales WHERE month_id = 202001
     UNION ALL
     SELECT 'hire_revenue_at_branch', 'CLAYTON', NULL, sum(hire_revenue)
     FROM fact_hire WHERE company_branch = 'CLAYTON'
     UNION ALL
     SELECT 'sales_by_scale_in_season', 'Summer', price_scale, sum(sales_revenue)
     FROM fact_sales WHERE month_id % 100 IN (12, 1, 2) GROUP BY price_scale)
    UNION ALL
    ({WITH_STUDY}
     SELECT 'suburbs_beyond', metres::text, suburb_name, count(*)
     FROM nearest NATURAL JOIN suburbs JOIN unnest([800, 400]) t(metres) ON nearest_stop_m > metres
     GROUP BY metres, suburb_name)
    UNION ALL
    SELECT 'distance_bands', NULL, distance_category, block_count FROM ({DISTANCE_BANDS})
) answers(question, argument, label, answer)"""
