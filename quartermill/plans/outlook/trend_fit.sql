WITH points AS (${rate_points})
SELECT
    series.*, first_quarter, last_quarter, n, intercept, slope AS slope_per_day,
    q AS slope_per_quarter_pp, mean_x, sxx, r_squared, s AS residual_se
FROM (${fitted_lines})
