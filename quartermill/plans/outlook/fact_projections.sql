WITH points AS (${rate_points})
SELECT * FROM (${scenario_forecasts})
