SELECT
    territory_id, quarter_start,
    count(*) AS provinces,
    avg(unemployment_rate) AS mean_rate,
    100 * sum(unemployed) FILTER (labour_force IS NOT NULL)
        / nullif(sum(labour_force) FILTER (unemployed IS NOT NULL), 0) AS pooled_rate
FROM (${current_labour})
GROUP BY ALL
