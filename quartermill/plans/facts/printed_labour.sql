-- The nine labour metrics per release, province and quarter.
SELECT
    territory_id, release_id, province, date,
    max(number) FILTER (metric = 'working_age_population') AS working_age_population,
    ${block_metrics}
FROM (${readings})
WHERE sheet = 'Table 2.3' AND province IS NOT NULL
GROUP BY ALL
