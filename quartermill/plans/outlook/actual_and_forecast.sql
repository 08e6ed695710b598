SELECT
    territory_id, province, date, projected_rate AS rate, projected_rate_lower AS rate_lower,
    projected_rate_upper AS rate_upper, is_projection
FROM (${fact_projections})
WHERE scenario = 'Baseline'
UNION ALL
SELECT territory_id, province, quarter_start, unemployment_rate, NULL, NULL, false
FROM (${current_rates})
