-- The two-year summary of each line through points(series, date, y).
SELECT
    series.*,
    round(last_y, 1) AS current_rate,
    round(outlook, 1) AS projected_rate_2yrs,
    round(outlook - last_y, 1) AS change_in_2yrs,
    direction AS trend_direction,
    round(q, 3) AS slope_per_quarter_pp,
    round(r_squared, 3) AS r_squared,
    n AS data_points_used
FROM (${fitted_lines})
