"""DuckDB reference queries over the full input. Tests compare each streaming job's final result against them."""

from dialtally.deliveries.duckdb_sql import (
    DELIVERED_ACTIVITY,
    DELIVERED_PROFILE,
    DELIVERED_SALES,
)
from dialtally.layers.duckdb_sql import CURRENT_EMPLOYEES
from dialtally.plans.duckdb_sql import DEPARTMENT_METRICS

RECORDS_PER_DELIVERY_DAY = f"""
SELECT dataset, delivered_at::DATE AS delivered_on, count(DISTINCT file_id) AS file_count, count(*) AS row_count,
       count(*) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT file_id, id FROM ({DELIVERED_ACTIVITY})
    UNION ALL SELECT file_id, id FROM ({DELIVERED_PROFILE})
    UNION ALL SELECT file_id, id FROM ({DELIVERED_SALES})
) JOIN csv_deliveries USING (file_id)
GROUP BY ALL
"""

DISTINCT_SALES = "SELECT DISTINCT * EXCLUDE (received_at) FROM phone_sales"

CURRENT_DEPARTMENT_TOTALS = f"""
SELECT area, count(*) AS employee_count, {DEPARTMENT_METRICS} FROM ({CURRENT_EMPLOYEES}) GROUP BY area
"""

DAILY_COUNTRY_SALES = """
SELECT sold_at::DATE AS sold_on, country,
       count(*) FILTER (NOT late) AS sale_count, coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS total_quantity,
       count(*) FILTER (late) AS late_count, coalesce(sum(quantity) FILTER (late), 0)::BIGINT AS late_quantity
FROM (SELECT *, received_at > sold_at + INTERVAL 168 HOUR AS late FROM phone_sales WHERE sold_at IS NOT NULL)
GROUP BY ALL
"""

DAILY_QUALITY_COUNTS = """
SELECT received_at::DATE AS received_on, count(*) AS row_count, count(*) - count(id) AS null_ids,
       count(*) FILTER (age < 0) AS negative_ages, count(*) FILTER (quantity < 0) AS negative_quantities,
       count(*) FILTER (stranger) AS unknown_callers,
       count(*) FILTER (id IS NULL OR age < 0 OR quantity < 0 OR stranger) AS bad_rows,
       bad_rows * 10 > row_count AS alert
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM employee_activity a WHERE a.id = s.caller_id) AS stranger FROM phone_sales s)
GROUP BY 1
"""
