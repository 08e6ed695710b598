SELECT
    territory_id, step,
    count(*) AS forecasts,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(naive_miss)) AS naive_mae
FROM (${replayed_forecasts})
GROUP BY ALL
