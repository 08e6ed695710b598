SELECT
    territory_id, release_id, date, category AS gender, spaced_number AS unemployment_rate,
    ${calendar_columns}
FROM (${readings})
WHERE sheet = 'Table 2' AND spaced_number IS NOT NULL
