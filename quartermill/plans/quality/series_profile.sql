SELECT
    territory_id, province,
    min(quarter_start) AS first_quarter,
    max(quarter_start) AS last_quarter,
    count(*) AS quarters,
    date_diff('quarter', first_quarter, last_quarter) + 1 - count(*) AS missing_quarters,
    count(*) - count(unemployment_rate) AS null_rates,
    avg(unemployment_rate) AS mean_rate,
    arg_max(unemployment_rate, quarter_start) AS last_rate,
    max(quarter_start) < max(max(quarter_start)) OVER (PARTITION BY territory_id) AS is_stale,
    count(unemployment_rate) FILTER (year(quarter_start) >= 2015) >= 8 AS can_forecast
FROM (${current_labour})
GROUP BY territory_id, province
