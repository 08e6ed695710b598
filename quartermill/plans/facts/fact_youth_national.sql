SELECT *, unemployed / nullif(labour_force, 0) AS unemployment_rate, '15-34' AS age_group
FROM (
    SELECT
        territory_id, release_id, date,
        coalesce(sum(population), 0) AS population,
        coalesce(sum(labour_force), 0) AS labour_force,
        coalesce(sum(employed), 0) AS employed,
        coalesce(sum(unemployed), 0) AS unemployed
    FROM (${age_group_extract})
    WHERE age_group IN ('15-24', '25-34')
    GROUP BY ALL
)
