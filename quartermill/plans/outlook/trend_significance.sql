WITH points AS (${rate_points})
SELECT
    series.*,
    n,
    q AS slope_per_quarter_pp,
    91 * sqrt(sse / (n - 2) / sxx) AS slope_se,
    q - t * slope_se AS slope_lower,
    q + t * slope_se AS slope_upper,
    CASE
        WHEN slope_lower > 0 THEN 'rising' WHEN slope_upper < 0 THEN 'falling' ELSE 'unclear'
    END AS verdict
FROM (${fitted_lines}) JOIN (${t_critical_values}) ON dof = n - 2
