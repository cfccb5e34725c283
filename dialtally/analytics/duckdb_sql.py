"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two."""

from dialtally.plans.duckdb_sql import EMPLOYEES, RANKED_PERFORMERS, SELLER_ORDER

_SALES_WITH_AREA = "phone_sales s JOIN employee_activity a ON s.caller_id = a.id"

STANDARDIZED_ADDRESSES = r"""
SELECT id, address, nullif(m.street, '') AS street, nullif(m.house, '') AS house_number,
       nullif(m.digits, '') || ' ' || upper(m.letters) AS postcode, nullif(m.town, '') AS town,
       CASE WHEN address IS NULL THEN 'missing' WHEN m.street <> '' THEN 'full'
            WHEN m.digits <> '' THEN 'no_street' ELSE 'unparsed' END AS status
FROM (
    SELECT *, regexp_extract(
        trim(regexp_replace(address, '[[:space:]\xA0]+', ' ', 'g'), ' '),
        '^(?:([^,]*[^, ])[, ]+(\d+[A-Za-z]?), ?)?(\d{4}) ?([A-Za-z]{2})(?:,[, ]*([^,]*[^, ])?|$)',
        ['street', 'house', 'digits', 'letters', 'town']) AS m
    FROM employee_profile
)
"""

BONUS_WINNERS = f"""
SELECT area, id, name, success_rate, sales_amount, rank, sales_amount = max(sales_amount) OVER () AS overall_winner
FROM ({RANKED_PERFORMERS})
QUALIFY sales_amount = max(sales_amount) OVER (PARTITION BY area)
"""

TOP_SELLERS_PER_DEPARTMENT = f"""
SELECT area, row_number() OVER (PARTITION BY area ORDER BY {SELLER_ORDER})::INT AS position, * EXCLUDE (area)
FROM ({EMPLOYEES}) QUALIFY position <= 100
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT *, rank() OVER (PARTITION BY country, area ORDER BY total_quantity DESC NULLS LAST)::INT AS rank,
       total_quantity / nullif(sum(total_quantity) OVER (PARTITION BY country, area), 0) AS share
FROM (SELECT country, area, product_sold, sum(quantity)::BIGINT AS total_quantity FROM {_SALES_WITH_AREA} GROUP BY ALL)
QUALIFY rank <= 3
"""

MONTHLY_LEADERS = """
WITH totals AS (
    SELECT country, date_trunc('month', sold_at)::DATE AS month, caller_id, sum(quantity)::BIGINT AS total_quantity
    FROM phone_sales
    WHERE sold_at IS NOT NULL AND quantity IS NOT NULL AND caller_id IN (SELECT id FROM employee_profile)
    GROUP BY ALL
)
SELECT country, month, caller_id, (SELECT min(name) FROM employee_profile WHERE id = caller_id) AS name,
       total_quantity,
       total_quantity - (
           SELECT max(o.total_quantity) FROM totals o
           WHERE o.country IS NOT DISTINCT FROM t.country AND o.month = t.month AND o.caller_id <> t.caller_id
       ) AS margin
FROM (SELECT * FROM totals QUALIFY total_quantity = max(total_quantity) OVER (PARTITION BY country, month)) t
"""

EMPLOYEE_SCORECARDS = f"""
SELECT id, area, name, sales_amount, calls_successful / nullif(calls_made, 0) AS success_rate,
       coalesce(sales, 0) AS sale_count, coalesce(units, 0)::BIGINT AS total_quantity,
       coalesce(companies, 0) AS company_count,
       if(sales_amount IS NULL, NULL, rank() OVER (PARTITION BY area ORDER BY sales_amount DESC NULLS LAST))
           AS area_rank,
       if(sales_amount IS NULL, NULL, rank() OVER (ORDER BY sales_amount DESC NULLS LAST)) AS company_rank
FROM ({EMPLOYEES}) LEFT JOIN (
    SELECT caller_id, count(*) AS sales, sum(quantity) AS units, count(DISTINCT company) AS companies
    FROM phone_sales GROUP BY caller_id
) ON caller_id = id
"""

DASHBOARD_TOTALS = f"""
SELECT grouping(country, area, product_sold)::INT AS level, country, area, product_sold, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT caller_id) AS seller_count
FROM {_SALES_WITH_AREA} GROUP BY CUBE (country, area, product_sold) HAVING count(*) > 0
"""

MONTHLY_TREND = f"""
WITH totals AS (
    SELECT area, date_trunc('month', sold_at)::DATE AS month, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
    FROM {_SALES_WITH_AREA} WHERE sold_at IS NOT NULL GROUP BY ALL
)
SELECT t.*, p.total_quantity AS previous_quantity,
       (t.total_quantity - p.total_quantity) / nullif(p.total_quantity, 0) AS growth,
       sum(t.total_quantity) OVER (PARTITION BY t.area, year(t.month) ORDER BY t.month)::BIGINT AS year_to_date
FROM totals t LEFT JOIN totals p ON p.area IS NOT DISTINCT FROM t.area AND p.month + INTERVAL 1 MONTH = t.month
"""

PRODUCT_MIX_BY_AGE = """
SELECT *, total_quantity / sum(total_quantity) OVER (PARTITION BY age_band) AS share,
       share / (sum(total_quantity) OVER (PARTITION BY product_sold) / sum(total_quantity) OVER ()) AS lift
FROM (
    SELECT if(age BETWEEN 1 AND 120, age // 10 * 10, NULL) AS age_band, product_sold,
           sum(quantity)::BIGINT AS total_quantity
    FROM phone_sales WHERE product_sold IS NOT NULL AND quantity > 0 GROUP BY ALL
)
"""
