SELECT
    territory_id, step,
    count(*) AS forecasts,
    count(*) FILTER (-miss > margin + 1e-9) AS above,
    count(*) FILTER (miss > margin + 1e-9) AS below,
    100 * (forecasts - above - below) / forecasts AS coverage_pct,
    avg(margin) AS mean_margin
FROM (${replayed_forecasts})
GROUP BY territory_id, step
