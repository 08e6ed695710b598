SELECT
    territory_id,
    max(quarter_start) AS latest_quarter,
    avg(unemployment_rate) AS mean_rate,
    avg(unemployment_rate) FILTER (is_latest) AS latest_rate,
    sum(employed) FILTER (is_latest) AS latest_employed,
    sum(unemployed) FILTER (is_latest) AS latest_unemployed
FROM (
    SELECT *, quarter_start = max(quarter_start) OVER (PARTITION BY territory_id) AS is_latest
    FROM (${current_labour})
)
GROUP BY territory_id
