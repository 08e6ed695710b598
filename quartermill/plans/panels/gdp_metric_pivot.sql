SELECT
    territory_id, province, gdp_year,
    avg(amount) FILTER (metric = 'constant_price_growth_pct') AS constant_price_growth_pct,
    avg(amount) FILTER (metric = 'constant_price_rand') AS constant_price_rand,
    avg(amount) FILTER (metric = 'current_price_pct') AS current_price_pct,
    avg(amount) FILTER (metric = 'current_price_rand') AS current_price_rand
FROM gdp_reports
GROUP BY ALL
HAVING coalesce(
    constant_price_growth_pct, constant_price_rand, current_price_pct, current_price_rand
) IS NOT NULL
