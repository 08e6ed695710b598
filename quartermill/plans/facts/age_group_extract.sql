SELECT
    territory_id, release_id, category AS age_group, date,
    max(number) FILTER (metric = 'population') AS population,
    ${block_metrics}
FROM (${readings})
WHERE sheet = 'Table2.2'
GROUP BY ALL
