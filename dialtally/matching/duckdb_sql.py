"""What the queries of this package return, stated in plain DuckDB SQL. The tests compare the two.

These compare all pairs and follow all paths, which is only feasible on small tables.
"""

import string

from dialtally.quality.duckdb_sql import POSTCODE

_ALPHABETS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

SAME_PERSON_GROUPS = f"""
WITH RECURSIVE signatures AS (
    SELECT DISTINCT id, translate(trim(name, ' '), {_ALPHABETS}) AS who, regexp_extract(address, '{POSTCODE}') AS place
    FROM (SELECT id, name, address FROM employee_profile UNION ALL SELECT id, name, address FROM employee_updates)
    WHERE id IS NOT NULL AND who <> '' AND place <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM signatures a JOIN signatures b USING (who, place)),
reach AS (SELECT * FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id HAVING count(*) > 1
"""

COMPANY_GROUPS = rf"""
WITH RECURSIVE spellings AS (
    SELECT company, count(*) AS n,
           regexp_replace(translate(company, {_ALPHABETS}), '[\x00-/:-`{{-\x7F]', '', 'g') AS form
    FROM phone_sales WHERE company IS NOT NULL GROUP BY company
),
-- DuckDB's edit distance counts bytes, so it only narrows down the pairs whose characters are then compared.
near AS (
    SELECT a.company, b.company AS other, a.form AS x, b.form AS y FROM spellings a, spellings b
    WHERE abs(length(a.form) - length(b.form)) <= 1 AND levenshtein(a.form, b.form) <= 4
),
links AS (
    SELECT company, other FROM near
    WHERE company = other OR (x = y AND x <> '') OR (least(length(x), length(y)) >= 8 AND list_bool_or([
        left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
                                     OR substr(x, i + 1) = substr(y, i + 2))
        FOR i IN range(length(x) + 1)]))
),
reach AS (SELECT * FROM links UNION SELECT r.company, l.other FROM reach r JOIN links l ON r.other = l.company)
SELECT r.company, first(other ORDER BY n DESC, other) AS group_name, count(*) AS spelling_count,
       sum(n)::BIGINT AS sale_count
FROM reach r JOIN spellings s ON r.other = s.company GROUP BY r.company
"""
