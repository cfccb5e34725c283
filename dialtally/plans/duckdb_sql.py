"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two.

The report statements name their inputs `employee_activity`, `employee_profile` and `phone_sales`, so that a
surrounding WITH clause can put other rows in their place.
"""

from dialtally.deliveries.duckdb_sql import (
    DELIVERED_ACTIVITY,
    DELIVERED_PROFILE,
    DELIVERED_SALES,
)
from dialtally.quality.duckdb_sql import (
    ALL_CHECKS,
    BASIC_CHECKS,
    POSTCODE,
    SPACE,
    WARNINGS,
)

EMPLOYEES = """
SELECT id, area, calls_made, calls_successful, name, address, sales_amount
FROM employee_activity JOIN employee_profile USING (id)
"""

SELLER_ORDER = """
sales_amount DESC NULLS LAST, id, calls_made NULLS FIRST, calls_successful NULLS FIRST,
name NULLS FIRST, address NULLS FIRST
"""

_ADDRESS_PARTS = f"""
trim(regexp_replace(regexp_replace(regexp_replace(
    address, '{POSTCODE}', '', 'g'), ',{SPACE}*,', ',', 'g'), '^,{SPACE}*|{SPACE}*,$', '', 'g'), ' '
) AS street_address,
regexp_extract(address, '{POSTCODE}') AS zip_code
"""

SPLIT_ADDRESSES = f"SELECT id, address, {_ADDRESS_PARTS} FROM employee_profile"

IT_TOP_SELLERS = (
    f"SELECT * FROM ({EMPLOYEES}) WHERE area = 'IT' ORDER BY {SELLER_ORDER} LIMIT 100"
)

MARKETING_ADDRESSES = (
    f"SELECT {_ADDRESS_PARTS} FROM ({EMPLOYEES}) WHERE area = 'Marketing'"
)

DEPARTMENT_METRICS = """
round(sum(sales_amount), 2) AS total_sales_amount,
format('{:,.2f}', sum(calls_successful)::DOUBLE / nullif(sum(calls_made), 0) * 100) || '%' AS call_success_rate
"""

DEPARTMENT_BREAKDOWN = (
    f"SELECT area, {DEPARTMENT_METRICS} FROM ({EMPLOYEES}) GROUP BY area"
)

RANKED_PERFORMERS = f"""
SELECT *, rank() OVER (PARTITION BY area ORDER BY success_rate DESC, sales_amount DESC NULLS LAST)::INT AS rank
FROM (SELECT *, calls_successful::DOUBLE / nullif(calls_made, 0) AS success_rate FROM ({EMPLOYEES}))
WHERE success_rate > 0.75
QUALIFY rank <= 3
"""

TOP_PERFORMERS = f"""
SELECT area, name, format('{{:,.2f}}', success_rate * 100) || '%' AS success_rate_pct, sales_amount, rank
FROM ({RANKED_PERFORMERS})
"""

TOP_PRODUCTS = """
SELECT area, product_sold, sum(quantity)::BIGINT AS total_quantity,
       rank() OVER (PARTITION BY area ORDER BY sum(quantity) DESC NULLS LAST)::INT AS rank
FROM phone_sales s JOIN employee_activity a ON s.caller_id = a.id
WHERE country = 'Netherlands'
GROUP BY area, product_sold
QUALIFY rank <= 3
"""

BEST_SALESPEOPLE = """
SELECT country, name, sum(quantity)::BIGINT AS total_quantity
FROM phone_sales s JOIN employee_profile p ON s.caller_id = p.id
GROUP BY country, name
QUALIFY rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC NULLS LAST) = 1
"""

BEST_SALESPEOPLE_BY_ID = """
SELECT country, caller_id AS id, sum(quantity)::BIGINT AS total_quantity
FROM phone_sales WHERE caller_id IN (SELECT id FROM employee_profile)
GROUP BY country, caller_id
QUALIFY rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC NULLS LAST) = 1
"""

CONTROL_TOTALS = f"""
SELECT 'it_data' AS output, count(*) AS row_count, sum(sales_amount) AS control_total FROM ({IT_TOP_SELLERS})
UNION ALL SELECT 'marketing_address_info', count(*), NULL FROM ({MARKETING_ADDRESSES})
UNION ALL SELECT 'department_breakdown', count(*), sum(total_sales_amount) FROM ({DEPARTMENT_BREAKDOWN})
UNION ALL SELECT 'top_3', count(*), sum(sales_amount) FROM ({TOP_PERFORMERS})
UNION ALL SELECT 'top_3_most_sold_per_department_netherlands', count(*), sum(total_quantity)::DOUBLE
          FROM ({TOP_PRODUCTS})
UNION ALL SELECT 'best_salesperson', count(*), sum(total_quantity)::DOUBLE FROM ({BEST_SALESPEOPLE})
"""

FILES_FROM_DELIVERIES = f"""
WITH employee_activity AS ({DELIVERED_ACTIVITY}),
     employee_profile AS ({DELIVERED_PROFILE}),
     phone_sales AS ({DELIVERED_SALES}),
     headers(output, header) AS (VALUES
         ('it_data', 'id,area,calls_made,calls_successful,name,address,sales_amount'),
         ('marketing_address_info', 'street_address,zip_code'),
         ('department_breakdown', 'area,total_sales_amount,call_success_rate'),
         ('top_3', 'area,name,success_rate_pct,sales_amount,rank'),
         ('top_3_most_sold_per_department_netherlands', 'area,product_sold,total_quantity,rank'),
         ('best_salesperson', 'country,name,total_quantity'))
SELECT output, output || '/' || output || '.csv' AS file, header, row_count, control_total
FROM ({CONTROL_TOTALS}) JOIN headers USING (output)
"""

STRICT_RUN_OUTCOME = f"""
SELECT CASE WHEN seq IS NULL THEN 'completed' ELSE 'halted' END AS status,
       seq, dataset, rule, column_name, observed, expected,
       CASE WHEN seq IS NULL THEN 6 ELSE 0 END AS files_written
FROM (SELECT 1) LEFT JOIN (SELECT * FROM ({ALL_CHECKS}) WHERE NOT passed ORDER BY seq LIMIT 1) ON true
"""

BASIC_RUN_OUTCOME = f"""
SELECT 'warning' AS kind, concat_ws('.', dataset, rule, column_name) AS item, observed
FROM ({BASIC_CHECKS}) WHERE NOT passed
UNION ALL SELECT 'output', output, row_count FROM ({CONTROL_TOTALS})
"""

JOURNAL_OF_TWO_RUNS = f"""
WITH warnings AS ({WARNINGS}),
runs AS (SELECT run_no, run_no = 2 AND EXISTS (FROM warnings) AS halted FROM (VALUES (1), (2)) t(run_no)),
entries(run_no, section, place, kind, item, detail, row_count) AS (
    SELECT run_no, 1, 1, 'option', 'halt_on_failure', (run_no = 2)::VARCHAR, NULL FROM runs
    UNION ALL SELECT run_no, 1, 2, 'option', 'skip_intermediate', 'false', NULL FROM runs
    UNION ALL SELECT run_no, 2, seq, 'input', dataset, NULL, observed FROM runs, ({BASIC_CHECKS})
              WHERE rule = 'row_count'
    UNION ALL SELECT run_no, 3, seq, 'warning', dataset, message, NULL FROM runs, warnings WHERE halts OR NOT halted
    UNION ALL SELECT run_no, 4, list_position(
                  ['it_data', 'marketing_address_info', 'department_breakdown', 'top_3',
                   'top_3_most_sold_per_department_netherlands', 'best_salesperson'], output
              ), 'output', output, output || '/' || output || '.csv', row_count
              FROM runs, ({CONTROL_TOTALS}) WHERE NOT halted
    UNION ALL SELECT run_no, 5, 1, 'end', if(halted, 'halted', 'completed'), NULL, NULL FROM runs
)
SELECT run_no, row_number() OVER (PARTITION BY run_no ORDER BY section, place)::INT AS entry_no,
       kind, item, detail, row_count
FROM entries
"""
