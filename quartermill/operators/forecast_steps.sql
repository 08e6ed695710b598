-- Eight quarters of each line through points(series, date, y), with the 95% prediction margin.
SELECT
    series,
    q,
    step::INTEGER AS step,
    (last_quarter + to_months(3 * step::INTEGER))::DATE AS date,
    intercept + slope * (max_x + 91 * step) AS line,
    t * s * sqrt(1 + 1 / n + (max_x + 91 * step - mean_x) ^ 2 / sxx) AS margin
FROM (SELECT *, unnest(range(1, 9)) AS step FROM (${fitted_lines}))
JOIN (${t_critical_values}) ON dof = n - 2
