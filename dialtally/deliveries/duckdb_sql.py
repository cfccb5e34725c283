"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two."""

from dialtally.quality.duckdb_sql import ADDRESS_OK
from dialtally.schemas import ACTIVITY, CSV_SCHEMAS, PROFILE, SALES

_QUOTED = r'"(?:\\+[^\\]|[^"\\])*"'
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LINES = rf"""
SELECT *, list_transform(
    regexp_extract_all(line || ',', '({_QUOTED}|[^,]*),', 1),
    lambda f: if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f)
) AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (csv_text), regexp_split_to_array(csv_text, '\r?\n') AS lines FROM csv_deliveries)
)
WHERE trim(line, ' ') <> ''
"""
_HEADERS = f"""
SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS names FROM ({_LINES}) GROUP BY file_id
"""
_RECORDS = f"SELECT * FROM ({_LINES}) JOIN ({_HEADERS}) USING (file_id) WHERE line_no > header_no"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _number(text: str, data_type: str) -> str:
    notation = _DECIMAL if data_type == "double" else _INTEGER
    return f"if(regexp_full_match({text}, '{notation}'), try_cast({text} AS {data_type}), NULL)"


def _typed_fields(dataset: str) -> dict[str, str]:
    types = {
        field.name: field.dataType.simpleString() for field in CSV_SCHEMAS[dataset]
    }
    return {
        name: _field_sql(name) if kind == "string" else _number(_field_sql(name), kind)
        for name, kind in types.items()
    }


def _typed_records_sql(dataset: str) -> str:
    columns = ", ".join(
        f"{value} AS {name}" for name, value in _typed_fields(dataset).items()
    )
    return f"SELECT file_id, {columns} FROM ({_RECORDS}) WHERE dataset = '{dataset}'"


def _rejected_lines_sql(dataset: str) -> str:
    typed = _typed_fields(dataset)
    bad_header = " OR ".join(
        f"len(list_filter(names, lambda n: n = '{name}')) <> 1" for name in typed
    )
    bad_number = " OR ".join(
        f"({_field_sql(name)} IS NOT NULL AND {value} IS NULL)"
        for name, value in typed.items()
    )
    return f"""
    SELECT file_id, line_no, dataset,
           CASE WHEN {bad_header} THEN 'bad_header'
                WHEN len(fields) <> len(names) OR NOT regexp_full_match(line || ',', '(({_QUOTED}|[^",]*),)*')
                    THEN 'field_count'
                WHEN {bad_number} THEN 'bad_number' END AS reason,
           line
    FROM ({_RECORDS}) WHERE dataset = '{dataset}' AND reason IS NOT NULL
    """


def _column_check_sql(dataset: str) -> str:
    typed = {
        name: value
        for name, value in _typed_fields(dataset).items()
        if name not in ("company", "recipient")
    }
    lowered = "[translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR n IN names]"
    return f"""
    SELECT file_id, dataset, coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string([n FOR n IN {list(typed)} IF n NOT IN missing || names], ','), '')
               AS recased_columns,
           missing = [] AS loaded, if(loaded, coalesce(records, 0), 0) AS row_count,
           if(loaded, coalesce(gaps, 0), 0)::BIGINT AS null_count
    FROM (
        SELECT *, [c FOR c IN {list(typed)} IF coalesce(len([l FOR l IN {lowered} IF l = c]), 0) <> 1] AS missing
        FROM csv_deliveries LEFT JOIN ({_HEADERS}) USING (file_id) WHERE dataset = '{dataset}'
    ) LEFT JOIN (
        SELECT file_id, count(*) AS records,
               sum({" + ".join(f"({value} IS NULL)::INT" for value in typed.values())}) AS gaps
        FROM (SELECT * REPLACE ({lowered} AS names) FROM ({_RECORDS}) WHERE dataset = '{dataset}') GROUP BY file_id
    ) USING (file_id)
    """


DELIVERED_ACTIVITY = _typed_records_sql(ACTIVITY)
DELIVERED_PROFILE = _typed_records_sql(PROFILE)
DELIVERED_SALES = _typed_records_sql(SALES)

REJECTED_LINES = " UNION ALL ".join(map(_rejected_lines_sql, CSV_SCHEMAS))

FILES_WITH_REQUIRED_COLUMNS = " UNION ALL ".join(map(_column_check_sql, CSV_SCHEMAS))

INFERRED_TYPES = f"""
SELECT file_id, position, column_name, count(value) AS filled_count,
       CASE count(value) WHEN 0 THEN 'string'
            WHEN count({_number("value", "int")}) THEN 'int'
            WHEN count({_number("value", "bigint")}) THEN 'bigint'
            WHEN count({_number("value", "double")}) THEN 'double' ELSE 'string' END AS inferred_type
FROM (
    SELECT file_id, position, column_name, nullif(fields[position], '') AS value
    FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
          FROM ({_HEADERS}))
    LEFT JOIN ({_RECORDS}) USING (file_id)
)
GROUP BY file_id, position, column_name
"""

FILE_AUDIT = f"""
SELECT file_id, batch_id, dataset, expected_rows, coalesce(records, 0) AS row_count,
       coalesce(records, 0) = expected_rows AS count_ok,
       nullif(first(file_id) OVER (PARTITION BY batch_id, dataset, csv_text ORDER BY delivered_at, file_id), file_id)
           AS copy_of
FROM csv_deliveries
LEFT JOIN (SELECT file_id, count(*) - 1 AS records FROM ({_LINES}) GROUP BY file_id) USING (file_id)
"""

HEADER_LAYOUTS = f"""
WITH standards(dataset, standard) AS (
    VALUES {", ".join(f"('{dataset}', {layout.names})" for dataset, layout in CSV_SCHEMAS.items())}
),
layouts AS (
    SELECT dataset, standard, coalesce(names, []) AS names, count(*) AS file_count, min(delivered_at) AS first_seen
    FROM csv_deliveries JOIN standards USING (dataset) LEFT JOIN ({_HEADERS}) USING (file_id) GROUP BY ALL
)
SELECT dataset, coalesce(array_to_string(names, '|'), '') AS header, file_count, first_seen,
       coalesce(array_to_string([n FOR n IN standard IF n NOT IN names], '|'), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN standard], '|'), '') AS unknown_columns,
       places <> list_sort(places) AS reordered
FROM (SELECT *, [list_position(names, n) FOR n IN standard IF n IN names] AS places FROM layouts)
"""

BATCH_VERDICTS = f"""
WITH files AS (
    SELECT file_id, batch_id, dataset, expected_rows FROM csv_deliveries
    QUALIFY row_number() OVER (PARTITION BY batch_id, dataset ORDER BY delivered_at DESC, file_id DESC) = 1
),
a AS (SELECT * FROM ({DELIVERED_ACTIVITY}) JOIN files USING (file_id)),
p AS (SELECT * FROM ({DELIVERED_PROFILE}) JOIN files USING (file_id)),
s AS (SELECT * FROM ({DELIVERED_SALES}) JOIN files USING (file_id)),
places(dataset, place) AS (VALUES ('employee_activity', 1), ('employee_profile', 2), ('phone_sales', 3)),
ids AS (
    SELECT batch_id, 1 AS place, id FROM a
    UNION ALL SELECT batch_id, 2, id FROM p UNION ALL SELECT batch_id, 3, id FROM s
),
batches AS (SELECT DISTINCT batch_id FROM csv_deliveries),
failures AS (
    SELECT batch_id, 2 * place - 1 AS seq FROM ids WHERE id IS NULL
    UNION SELECT batch_id, 2 * place FROM ids GROUP BY batch_id, place, id HAVING count(*) > 1
    UNION SELECT batch_id, 6 + place
          FROM (SELECT * FROM batches, places) due LEFT JOIN files USING (batch_id, dataset)
          WHERE file_id IS NULL OR expected_rows <> (
              SELECT count(*) FROM ids WHERE ids.batch_id = due.batch_id AND ids.place = due.place)
    UNION SELECT batch_id, 10 FROM a WHERE calls_made < 0
    UNION SELECT batch_id, 11 FROM a WHERE calls_successful < 0
    UNION SELECT batch_id, 12 FROM p WHERE sales_amount < 0
    UNION SELECT batch_id, 13 FROM s WHERE age < 0
    UNION SELECT batch_id, 14 FROM s WHERE quantity < 0
    UNION SELECT batch_id, 15 FROM s ANTI JOIN a ON a.batch_id = s.batch_id AND a.id = s.caller_id
    UNION SELECT batch_id, 16 FROM a WHERE calls_successful > calls_made
    UNION SELECT batch_id, 17 FROM p WHERE NOT {ADDRESS_OK}
)
SELECT batch_id, coalesce(string_agg(seq, ',' ORDER BY seq), '') AS failed_checks, min(seq) AS first_failed,
       count(seq) = 0 AS accepted
FROM batches LEFT JOIN failures USING (batch_id) GROUP BY batch_id
"""

PROFILES_AS_PUBLISHED = r"""
SELECT id, nullif(regexp_replace(name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS name,
       nullif(regexp_replace(address, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS address, sales_amount
FROM employee_profile
"""

SALES_PER_COUNTRY = """
SELECT nullif(country, '') AS country, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity
FROM phone_sales GROUP BY 1
"""
