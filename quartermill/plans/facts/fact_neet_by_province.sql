SELECT
    territory_id, release_id, province, date,
    ${calendar_columns},
    spaced_number AS neet_thousands
FROM (${readings})
WHERE sheet = 'Table7c' AND spaced_number IS NOT NULL
