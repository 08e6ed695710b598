SELECT
    territory_id, quarter_start,
    count(*) AS provinces,
    first(province ORDER BY unemployment_rate DESC, province) AS high_province,
    max(unemployment_rate) AS high_rate,
    first(province ORDER BY unemployment_rate, province) AS low_province,
    min(unemployment_rate) AS low_rate,
    high_rate - low_rate AS gap_pp
FROM (${current_rates})
GROUP BY territory_id, quarter_start
