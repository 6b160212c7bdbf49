"""Independent DuckDB SQL reference implementations of the registry queries."""

_INTAKE_LINES_CTE = """lines AS (
    SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND birth_date >= '0001' THEN try_cast(birth_date AS DATE) END AS born
    FROM pet_intake
), valid_lines AS (
    SELECT line_id, name, pet_type, born AS birth_date, owner FROM lines
    WHERE name IS NOT NULL AND pet_type IS NOT NULL AND born IS NOT NULL AND owner IS NOT NULL
)"""

_NEXT_ID_EXPR = (
    "(SELECT coalesce(max(pet_id), 0) FROM pet) + row_number() OVER (ORDER BY line_id)"
)
_BORN_IN_2020_PREDICATE = "birth_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"

LOADED_PETS_SQL = f"""
WITH {_INTAKE_LINES_CTE}
SELECT *, {_BORN_IN_2020_PREDICATE} AS born_in_range
FROM (
    SELECT * FROM pet
    UNION ALL SELECT {_NEXT_ID_EXPR}, name, pet_type, birth_date, owner FROM valid_lines)
"""

LINE_OUTCOMES_SQL = f"""
WITH {_INTAKE_LINES_CTE}, inserted AS (
    SELECT *, {_NEXT_ID_EXPR} AS new_id
    FROM (
        SELECT min(line_id) AS line_id, name, pet_type, birth_date, owner
        FROM valid_lines ANTI JOIN pet USING (name, pet_type, birth_date, owner) GROUP BY ALL)
)
SELECT v.line_id,
       CASE WHEN new_id IS NULL THEN 'known' WHEN v.line_id = i.line_id THEN 'inserted'
            ELSE 'repeated' END AS action,
       min(coalesce(pet_id, new_id)) AS pet_id
FROM valid_lines v
LEFT JOIN pet USING (name, pet_type, birth_date, owner)
LEFT JOIN inserted i USING (name, pet_type, birth_date, owner)
GROUP BY ALL
UNION ALL SELECT line_id, 'rejected', NULL FROM lines ANTI JOIN valid_lines USING (line_id)
"""

INTAKE_VIOLATIONS_SQL = f"""
WITH {_INTAKE_LINES_CTE}
SELECT line_id, column_name, 'not_null' AS rule, bad_value
FROM (
    SELECT line_id, unnest(['name', 'pet_type', 'birth_date', 'owner']) AS column_name,
           unnest([name, pet_type, birth_date, owner]) AS bad_value
    FROM lines)
WHERE bad_value IS NULL
UNION ALL
SELECT line_id, 'birth_date', 'bad_date', birth_date FROM lines
WHERE birth_date IS NOT NULL AND born IS NULL
"""

PETS_BORN_BETWEEN_SQL = f"SELECT * FROM pet WHERE {_BORN_IN_2020_PREDICATE}"

SEARCH_RESULTS_SQL = """
SELECT search_id, count(pet_id) AS n_pets, count(DISTINCT pet_type) AS n_types,
       min(birth_date) AS first_birth, max(birth_date) AS last_birth
FROM pet_searches LEFT JOIN pet
  ON birth_date BETWEEN if(begin_date < end_date, begin_date, end_date)
                    AND if(begin_date < end_date, end_date, begin_date)
GROUP BY search_id
"""

DUPLICATE_PETS_SQL = """
SELECT pet_id, min(pet_id) OVER same AS keep_id, count(*) OVER same AS group_size FROM pet
WINDOW same AS (
    PARTITION BY birth_date, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g'),
                 regexp_replace(trim(lower(pet_type), ' '), ' +', ' ', 'g'),
                 regexp_replace(trim(lower(owner), ' '), ' +', ' ', 'g'))
QUALIFY group_size > 1
"""
