SELECT
    territory_id, province, current_rate, projected_rate_2yrs, slope_per_quarter_pp,
    row_number() OVER (
        PARTITION BY territory_id ORDER BY projected_rate_2yrs DESC, province
    ) AS position
FROM (${fact_trend_summary})
WHERE trend_direction = 'Worsening'
