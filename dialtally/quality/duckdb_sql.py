"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two."""

from dialtally.schemas import DATASETS, TABLE_SCHEMAS

SPACE = "[[:space:]]"
POSTCODE = f"[0-9]{{4}}{SPACE}[A-Z]{{2}}"
ADDRESS_OK = (
    f"regexp_matches(address, '^[A-Za-z0-9 ]+,{SPACE}*[0-9]+,{SPACE}*{POSTCODE}')"
)

_COLUMNS = [
    (dataset, field.name, field.dataType.simpleString())
    for dataset in DATASETS
    for field in TABLE_SCHEMAS[dataset]
]
_NUMERIC_TYPES = ("int", "bigint", "double")


def _check_sql(
    dataset: str, rule: str, column: str, observed: str, expected: int = 0
) -> str:
    return f"""'{dataset}' AS dataset, '{rule}' AS rule, nullif('{column}', '') AS column_name,
        ({observed})::BIGINT AS observed, {expected}::BIGINT AS expected FROM {dataset}"""


def _count_where_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _suite_sql(*checks: str) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {seq} AS seq, {check}" for seq, check in enumerate(checks, start=1)
    )
    return f"SELECT *, observed = expected AS passed FROM ({rows})"


_NOT_NULL_SQL = [
    _check_sql(dataset, "not_null", "id", _count_where_sql("id IS NULL"))
    for dataset in DATASETS
]
_UNIQUE_SQL = [
    _check_sql(dataset, "unique", "id", "count(*) - count(DISTINCT [id])")
    for dataset in DATASETS
]
_ROW_COUNT_SQL = [
    _check_sql(dataset, "row_count", "", "count(*)", size)
    for dataset, size in zip(DATASETS, (1000, 1000, 10000))
]
_NON_NEGATIVE_SQL = [
    _check_sql(dataset, "non_negative", column, _count_where_sql(f"{column} < 0"))
    for dataset, column, data_type in _COLUMNS
    if data_type in ("int", "double")
]
_IS_UNKNOWN_CALLER = (
    "NOT coalesce(caller_id IN (SELECT id FROM employee_activity), false)"
)
_CALLER_SQL = _check_sql(
    "phone_sales", "references", "caller_id", _count_where_sql(_IS_UNKNOWN_CALLER)
)
_SUCCESSES_SQL = _check_sql(
    "employee_activity",
    "at_most",
    "calls_successful",
    _count_where_sql("calls_successful > calls_made"),
)
_ADDRESS_SQL = _check_sql(
    "employee_profile", "matches", "address", _count_where_sql(f"NOT {ADDRESS_OK}")
)
_BASIC_SQL = [
    *(check for pair in zip(_NOT_NULL_SQL, _UNIQUE_SQL) for check in pair),
    *_ROW_COUNT_SQL,
    *_NON_NEGATIVE_SQL,
]

NULL_ID_CHECKS = _suite_sql(*_NOT_NULL_SQL)
UNIQUE_ID_CHECKS = _suite_sql(*_UNIQUE_SQL)
ROW_COUNT_CHECKS = _suite_sql(*_ROW_COUNT_SQL)
NON_NEGATIVE_CHECKS = _suite_sql(*_NON_NEGATIVE_SQL)
CALLER_CHECK = _suite_sql(_CALLER_SQL)
SUCCESSES_CHECK = _suite_sql(_SUCCESSES_SQL)
ADDRESS_CHECK = _suite_sql(_ADDRESS_SQL)
BASIC_CHECKS = _suite_sql(*_BASIC_SQL)
INTERMEDIATE_CHECKS = _suite_sql(_CALLER_SQL, _SUCCESSES_SQL, _ADDRESS_SQL)
ALL_CHECKS = _suite_sql(*_BASIC_SQL, _CALLER_SQL, _SUCCESSES_SQL, _ADDRESS_SQL)

WARNINGS = f"""
SELECT seq, dataset, rule, column_name, observed, expected, seq = min(seq) OVER () AS halts,
       '[' || dataset || '] ' || CASE rule
           WHEN 'row_count' THEN 'Expected ' || expected || ' rows, found ' || observed || '.'
           WHEN 'references' THEN observed || ' caller_id value(s) have no matching id in employee_activity.'
           WHEN 'at_most' THEN observed || ' row(s) where calls_successful > calls_made.'
           WHEN 'matches' THEN observed || ' address(es) do not match the expected format.'
           ELSE 'Column ''' || column_name || ''' has ' || observed || ' '
               || CASE rule WHEN 'not_null' THEN 'NULL' WHEN 'unique' THEN 'duplicate' ELSE 'negative' END
               || ' value(s).'
       END AS message
FROM ({ALL_CHECKS}) WHERE NOT passed
"""

OFFENDING_VALUES = f"""
SELECT seq, dataset, rule, column_name, id, number, text
FROM ({ALL_CHECKS}) JOIN (
    SELECT 1 AS seq, id, NULL::DOUBLE AS number, NULL::VARCHAR AS text FROM employee_activity WHERE id IS NULL
    UNION ALL SELECT 3, id, NULL, NULL FROM employee_profile WHERE id IS NULL
    UNION ALL SELECT 5, id, NULL, NULL FROM phone_sales WHERE id IS NULL
    UNION ALL SELECT 10, id, calls_made, NULL FROM employee_activity WHERE calls_made < 0
    UNION ALL SELECT 11, id, calls_successful, NULL FROM employee_activity WHERE calls_successful < 0
    UNION ALL SELECT 12, id, sales_amount, NULL FROM employee_profile WHERE sales_amount < 0
    UNION ALL SELECT 13, id, age, NULL FROM phone_sales WHERE age < 0
    UNION ALL SELECT 14, id, quantity, NULL FROM phone_sales WHERE quantity < 0
    UNION ALL SELECT 16, id, calls_successful, NULL FROM employee_activity WHERE calls_successful > calls_made
    UNION ALL SELECT 17, id, NULL, address FROM employee_profile WHERE NOT {ADDRESS_OK}
) USING (seq)
"""

# Every cell of the three datasets. `size` is set for numbers and times, and `value` identifies any value.
_CELLS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, row_number() OVER () AS row_no,
        {f"({column} + 0.0::DOUBLE)" if data_type in _NUMERIC_TYPES else column}::VARCHAR AS value,
        {dict(string="NULL", timestamp_ntz=f"epoch_us({column})").get(data_type, column)}::DOUBLE AS size
        FROM {dataset}"""
    for dataset, column, data_type in _COLUMNS
)
_COLUMN_KINDS = "SELECT * FROM (VALUES {}) t(dataset, column_name, kind)".format(
    ", ".join(
        f"('{dataset}', '{column}', '{'number' if data_type in _NUMERIC_TYPES else data_type}')"
        for dataset, column, data_type in _COLUMNS
    )
)

CONFIGURED_RULE_RESULTS = f"""
WITH cells AS MATERIALIZED ({_CELLS}), kinds AS ({_COLUMN_KINDS}),
rules AS (SELECT * FROM quality_rules JOIN kinds USING (dataset, column_name)),
own AS (SELECT * FROM rules LEFT JOIN cells USING (dataset, column_name)),
observations AS (
    SELECT rule_id, (SELECT count(DISTINCT row_no) FROM cells c WHERE c.dataset = r.dataset) AS observed
    FROM quality_rules r WHERE check_kind = 'row_count' AND dataset IN (SELECT dataset FROM kinds)
    UNION ALL
    SELECT rule_id, count(row_no) - count(value) FROM own WHERE check_kind = 'not_null' GROUP BY rule_id
    UNION ALL
    SELECT rule_id, count(row_no) - count(DISTINCT [value]) FILTER (row_no IS NOT NULL)
    FROM own WHERE check_kind = 'unique' GROUP BY rule_id
    UNION ALL
    SELECT rule_id, count(*) FILTER (size < 0)
    FROM own WHERE check_kind = 'non_negative' AND kind = 'number' GROUP BY rule_id
    UNION ALL
    SELECT rule_id, count(*) FILTER (NOT try(regexp_matches(value, argument))) FROM own
    WHERE check_kind = 'matches' AND kind = 'string' AND try(regexp_matches('', argument)) IS NOT NULL
    GROUP BY rule_id
    UNION ALL
    SELECT rule_id, count(*) FILTER (o.size > c.size)
    FROM own o JOIN kinds k ON (k.dataset, k.column_name, k.kind) = (o.dataset, o.argument, o.kind)
    LEFT JOIN cells c ON c.dataset = k.dataset AND c.column_name = k.column_name AND c.row_no = o.row_no
    WHERE check_kind = 'at_most' AND o.kind <> 'string' GROUP BY rule_id
    UNION ALL
    SELECT rule_id, count(o.row_no) - count(c.value)
    FROM own o JOIN kinds k ON k.dataset || '.' || k.column_name = o.argument AND k.kind = o.kind
    LEFT JOIN (SELECT DISTINCT dataset, column_name, value FROM cells) c
        ON c.dataset = k.dataset AND c.column_name = k.column_name AND c.value = o.value
    WHERE check_kind = 'references' GROUP BY rule_id
)
SELECT rule_id, dataset, check_kind, column_name, observed,
       CASE WHEN observed IS NULL THEN 'invalid' WHEN observed = coalesce(expected, 0) THEN 'passed'
            ELSE 'failed' END AS status
FROM quality_rules LEFT JOIN observations USING (rule_id)
"""

COLUMN_PROFILE = f"""
WITH counts AS (SELECT dataset, column_name, value, min(size) AS size, count(*) AS n FROM ({_CELLS}) GROUP BY ALL)
SELECT dataset, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(size) FILTER (kind = 'number' AND isfinite(size)) AS min_number,
       max(size) FILTER (kind = 'number' AND isfinite(size)) AS max_number,
       (max(length(value)) FILTER (kind = 'string'))::INT AS max_length
FROM ({_COLUMN_KINDS}) LEFT JOIN counts USING (dataset, column_name)
GROUP BY dataset, column_name
"""

DUPLICATE_IDS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
        concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in names)})
            AS differing_columns
        FROM {dataset} t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
    for dataset, names in (
        (dataset, TABLE_SCHEMAS[dataset].names) for dataset in DATASETS
    )
)

SHARED_NAMES = """
SELECT name, count(*) AS employee_count, sum(units)::BIGINT AS total_quantity,
       max(units)::BIGINT AS best_single_quantity
FROM (
    SELECT name, (SELECT coalesce(sum(quantity), 0) FROM phone_sales WHERE caller_id = p.id) AS units
    FROM (SELECT DISTINCT id, name FROM employee_profile WHERE id IS NOT NULL) p
)
GROUP BY name HAVING count(*) > 1
"""

UNPAIRED_EMPLOYEES = """
SELECT *, activity_rows * profile_rows AS joined_rows,
       CASE WHEN activity_rows = 0 THEN 'no_activity' WHEN profile_rows = 0 THEN 'no_profile'
            ELSE 'repeated' END AS problem
FROM (
    SELECT id, (SELECT count(*) FROM employee_activity a WHERE a.id = i.id) AS activity_rows,
           (SELECT count(*) FROM employee_profile p WHERE p.id = i.id) AS profile_rows
    FROM (SELECT id FROM employee_activity UNION SELECT id FROM employee_profile) i WHERE id IS NOT NULL
)
WHERE activity_rows <> 1 OR profile_rows <> 1
"""

ORPHAN_CALLERS = """
SELECT * FROM (
    SELECT caller_id,
           EXISTS (SELECT 1 FROM employee_activity a WHERE a.id = caller_id) AS in_activity,
           EXISTS (SELECT 1 FROM employee_profile p WHERE p.id = caller_id) AS in_profile,
           count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
           min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
    FROM phone_sales GROUP BY caller_id
)
WHERE NOT (in_activity AND in_profile)
"""

JOIN_IMPACT = """
WITH matched AS (
    SELECT 'employee_activity' AS lookup, country, coalesce(quantity, 0)::BIGINT AS q,
           (SELECT count(*) FROM employee_activity e WHERE e.id = s.caller_id) AS m FROM phone_sales s
    UNION ALL
    SELECT 'employee_profile', country, coalesce(quantity, 0),
           (SELECT count(*) FROM employee_profile e WHERE e.id = s.caller_id) FROM phone_sales s
)
SELECT lookup, country, sum(q)::BIGINT AS source_quantity,
       count(*) FILTER (m = 0) AS lost_rows, sum(if(m = 0, q, 0))::BIGINT AS lost_quantity,
       sum(if(m > 1, m - 1, 0))::BIGINT AS added_rows, sum(if(m > 1, q * (m - 1), 0))::BIGINT AS added_quantity,
       sum(q * m)::BIGINT AS reported_quantity
FROM matched GROUP BY lookup, country
"""

DEPARTMENT_ISSUES = f"""
WITH flags AS (
    SELECT area, id IS NULL OR count(*) OVER (PARTITION BY id) > 1 AS id_flaw,
           coalesce(calls_made < 0 OR calls_successful < 0, false) AS negative,
           coalesce(calls_successful > calls_made, false) AS excess,
           NOT EXISTS (SELECT 1 FROM employee_profile p WHERE p.id = a.id) AS unmatched,
           EXISTS (SELECT 1 FROM employee_profile p WHERE p.id = a.id AND (sales_amount < 0 OR NOT {ADDRESS_OK}))
               AS profile_flaw
    FROM employee_activity a
)
SELECT area, count(*) AS row_count, count(*) FILTER (id_flaw) AS bad_id,
       count(*) FILTER (negative) AS negative_calls, count(*) FILTER (excess) AS excess_successes,
       count(*) FILTER (unmatched) AS no_profile, count(*) FILTER (profile_flaw) AS bad_profile,
       count(*) FILTER (NOT (id_flaw OR negative OR excess OR unmatched OR profile_flaw)) / count(*) AS clean_share
FROM flags GROUP BY area
"""

LABEL_VARIANTS = """
SELECT *, first(value) OVER by_use AS usual_value, first(row_count) OVER by_use AS usual_count
FROM (
    SELECT 'area' AS column_name, area AS value, count(*) AS row_count FROM employee_activity GROUP BY area
    UNION ALL SELECT 'country', country, count(*) FROM phone_sales GROUP BY country
    UNION ALL SELECT 'product_sold', product_sold, count(*) FROM phone_sales GROUP BY product_sold
)
WHERE value IS NOT NULL
WINDOW by_use AS (PARTITION BY column_name, lower(nfc_normalize(trim(value, ' '))) ORDER BY row_count DESC, value)
QUALIFY value <> usual_value
"""

ID_GAPS = """
SELECT id + 1 AS first_missing, following - 1 AS last_missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS following FROM phone_sales WHERE id IS NOT NULL)
WHERE id < following - 1
"""

MONTHLY_DRIFT = """
WITH cells AS (
    SELECT unnest(['country', 'product_sold']) AS column_name, date_trunc('month', sold_at)::DATE AS month,
           unnest([country, product_sold]) AS value
    FROM phone_sales WHERE sold_at IS NOT NULL),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY column_name, month) AS share
    FROM cells GROUP BY column_name, month, value),
previous AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM shares),
changes AS (
    SELECT column_name, month, value, sum(share) AS change
    FROM (FROM shares UNION ALL SELECT * REPLACE (-share AS share) FROM previous)
    WHERE month IN (SELECT month FROM shares INTERSECT SELECT month FROM previous) GROUP BY ALL)
SELECT column_name, month, sum(abs(change)) / 2 AS drift,
       first(value ORDER BY abs(change) DESC, value NULLS FIRST) AS moved_most,
       first(change ORDER BY abs(change) DESC, value NULLS FIRST) AS share_change
FROM changes GROUP BY ALL
"""
