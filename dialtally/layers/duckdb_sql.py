"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two.

Incremental tables are stated as a recomputation from all rows, which is what they must equal.
"""

from dialtally.deliveries.duckdb_sql import (
    BATCH_VERDICTS,
    DELIVERED_ACTIVITY,
    DELIVERED_PROFILE,
    DELIVERED_SALES,
)
from dialtally.plans.duckdb_sql import CONTROL_TOTALS, EMPLOYEES
from dialtally.quality.duckdb_sql import ADDRESS_OK

RAW_INVENTORY = """
SELECT file_id, dataset, file_name, delivered_at::DATE AS delivered_on,
       if(delivered_at < '2025-07-01', 1, 2) AS load_no, strlen(csv_text) AS byte_count, sha256(csv_text) AS sha256
FROM csv_deliveries
"""

ENRICHED_SALES = f"SELECT s.*, e.* EXCLUDE (id) FROM phone_sales s JOIN ({EMPLOYEES}) e ON s.caller_id = e.id"

CLEAN_EMPLOYEES = f"""
SELECT *, {ADDRESS_OK} AS address_ok
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM employee_activity) JOIN (SELECT DISTINCT * FROM employee_profile) USING (id)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)
WHERE (calls_made < 0 OR calls_successful < 0 OR sales_amount < 0 OR calls_successful > calls_made) IS NOT true
"""

_NUMBERED_VERSIONS = """
SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, caller_id DESC, company DESC, recipient DESC, age DESC, country DESC,
                             product_sold DESC, quantity DESC, sold_at DESC
) AS recency
FROM phone_sales
"""

_VALIDATED_SALES = f"""
SELECT * EXCLUDE (recency), concat_ws(',',
    CASE WHEN id IS NULL THEN 'null_id' WHEN recency > 1 THEN 'surplus_id' END,
    if(age < 0, 'negative_age', NULL),
    if(quantity < 0, 'negative_quantity', NULL),
    if(caller_id IN (SELECT id FROM employee_activity), NULL, 'unknown_caller')
) AS reasons
FROM ({_NUMBERED_VERSIONS})
"""

QUARANTINED_SALES = f"SELECT * FROM ({_VALIDATED_SALES}) WHERE reasons <> ''"

RELEASED_SALES = f"""
SELECT q.*, if(reasons = 'unknown_caller', known_in, NULL) AS released_in
FROM ({QUARANTINED_SALES}) q LEFT JOIN (
    SELECT id,
           min(if(logged_at < '2025-05-01', 1, if(logged_at < '2025-09-01', 2, 3))) AS known_in
    FROM employee_updates WHERE change_kind <> 'delete' GROUP BY id
) u ON q.caller_id = u.id
"""

RESTATED_MONTHS = f"""
WITH versions AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month, month + INTERVAL 1 MONTH AS closed_at
    FROM ({_NUMBERED_VERSIONS}) WHERE id IS NOT NULL
), judged AS (
    SELECT *, (SELECT min(recency) FROM versions o WHERE o.id = v.id AND o.received_at < v.closed_at) AS closing
    FROM versions v WHERE month IS NOT NULL
), totals AS (
    SELECT month, country, coalesce(sum(quantity) FILTER (recency = closing), 0)::BIGINT AS closed_quantity,
           coalesce(sum(quantity) FILTER (closing IS NULL), 0)::BIGINT AS late_quantity,
           coalesce(sum(quantity) FILTER (recency = 1), 0)::BIGINT AS final_quantity
    FROM judged WHERE recency IN (1, closing) GROUP BY ALL
)
SELECT month, country, closed_quantity, late_quantity,
       final_quantity - closed_quantity - late_quantity AS corrected_quantity, final_quantity
FROM totals
"""


def _metrics_after_load_sql(load_no: int, cutoff: str) -> str:
    return f"""(
    WITH csv_deliveries AS (SELECT * FROM all_deliveries WHERE delivered_at < '{cutoff}'),
    admitted AS (
        SELECT file_id, batch_id FROM csv_deliveries JOIN ({BATCH_VERDICTS}) USING (batch_id) WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY batch_id, dataset ORDER BY delivered_at DESC, file_id DESC) = 1
    ),
    employee_activity AS (SELECT * FROM ({DELIVERED_ACTIVITY}) SEMI JOIN admitted USING (file_id)),
    employee_profile AS (SELECT * FROM ({DELIVERED_PROFILE}) SEMI JOIN admitted USING (file_id)),
    phone_sales AS (SELECT * FROM ({DELIVERED_SALES}) SEMI JOIN admitted USING (file_id))
    SELECT {load_no} AS load_no, output, (SELECT count(*) FROM csv_deliveries) AS file_count,
           (SELECT count(DISTINCT batch_id) FROM admitted) AS batch_count, row_count, control_total
    FROM ({CONTROL_TOTALS})
    )"""


METRICS_AFTER_EACH_LOAD = f"""
WITH all_deliveries AS (SELECT * FROM csv_deliveries)
{_metrics_after_load_sql(1, "2025-05-01")} UNION ALL {_metrics_after_load_sql(2, "2025-09-01")} UNION ALL {_metrics_after_load_sql(3, "infinity")}
"""

CLEAN_AND_RAW_METRICS = f"""
WITH clean_employees AS ({CLEAN_EMPLOYEES}), clean_sales AS (SELECT * FROM ({_VALIDATED_SALES}) WHERE reasons = '')
SELECT clean.*, raw.row_count AS raw_row_count, raw.control_total AS raw_control_total
FROM (
    WITH employee_activity AS (SELECT id, area, calls_made, calls_successful FROM clean_employees),
         employee_profile AS (SELECT id, name, address, sales_amount FROM clean_employees),
         phone_sales AS (SELECT * FROM clean_sales)
    {CONTROL_TOTALS}
) clean JOIN ({CONTROL_TOTALS}) raw USING (output)
"""

CURRENT_SALES = f"SELECT * EXCLUDE (recency) FROM ({_NUMBERED_VERSIONS}) WHERE id IS NOT NULL AND recency = 1"

CURRENT_SALES_TOTALS = f"""
SELECT country, area, product_sold, count(*) AS sale_count, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
FROM ({CURRENT_SALES}) s JOIN employee_activity a ON s.caller_id = a.id GROUP BY ALL
"""

CURRENT_EMPLOYEES = f"""
SELECT *, NULL::TIMESTAMP AS changed_at FROM ({EMPLOYEES}) WHERE id NOT IN (SELECT id FROM employee_updates)
UNION ALL
SELECT id, area, calls_made, calls_successful, name, address, sales_amount, changed_at FROM employee_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND change_kind <> 'delete'
"""

_STARTING_AREAS = "SELECT id, min(area) AS area FROM employee_activity WHERE id IS NOT NULL GROUP BY id"

_EFFECTIVE_CHANGES = """
SELECT id, changed_at, change_kind <> 'delete' AS employed, if(change_kind = 'delete', NULL, area) AS area
FROM employee_updates QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
"""

DEPARTMENT_PERIODS = f"""
WITH states AS ({_EFFECTIVE_CHANGES} UNION ALL SELECT id, NULL, true, area FROM ({_STARTING_AREAS})),
moves AS (
    SELECT * FROM states WINDOW earlier AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY employed IS DISTINCT FROM lag(employed) OVER earlier OR area IS DISTINCT FROM lag(area) OVER earlier
)
SELECT id, area, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to
FROM moves QUALIFY employed
"""

UNITS_AT_SALE_TIME = f"""
SELECT date_trunc('month', sold_at)::DATE AS month,
       CASE WHEN NOT c.employed THEN 'departed' WHEN c.employed OR a.id IS NOT NULL THEN 'employed'
            ELSE 'unknown' END AS status,
       if(c.id IS NULL, a.area, c.area) AS area,
       count(*) AS sale_count, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
FROM phone_sales s
ASOF LEFT JOIN ({_EFFECTIVE_CHANGES}) c ON s.caller_id = c.id AND s.sold_at >= c.changed_at
LEFT JOIN ({_STARTING_AREAS}) a ON s.caller_id = a.id
WHERE sold_at IS NOT NULL GROUP BY ALL
"""
