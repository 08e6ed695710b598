-- The rows of a table "stacked" (name, key, row as JSON), one per column outside the key.
SELECT
    name, key, row, (row ->> 'territory_id')::BIGINT AS territory_id, field,
    CASE WHEN is_number THEN (row ->> field)::DOUBLE END AS value,
    CASE WHEN NOT is_number THEN row ->> field END AS label
FROM (
    SELECT *, json_type(row -> field) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_number
    FROM (SELECT *, unnest(json_keys(row)) AS field FROM stacked)
)
WHERE NOT list_contains(key || ['territory_id', 'release_id'], field)
