-- The rows of pooled_rate_model, without its prediction.
SELECT
    territory_id, province, quarter_start,
    unemployment_rate AS actual_rate,
    lag(unemployment_rate) OVER series AS previous_rate
FROM (${current_rates})
WINDOW series AS (PARTITION BY territory_id, province ORDER BY quarter_start)
QUALIFY year(quarter_start) >= 2023
    AND lag(quarter_start, 4) OVER series = quarter_start - INTERVAL 12 MONTH
