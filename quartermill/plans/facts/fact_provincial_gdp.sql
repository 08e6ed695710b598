SELECT
    territory_id, release_id, province, year(date)::INTEGER AS year,
    avg(number) FILTER (metric = 'constant_price_growth_pct') AS constant_price_growth_pct,
    avg(number) FILTER (metric = 'constant_price_rand') AS constant_price_rand,
    avg(number) FILTER (metric = 'current_price_pct') AS current_price_pct,
    avg(number) FILTER (metric = 'current_price_rand') AS current_price_rand
FROM (${readings})
WHERE sheet = 'Table 21' AND number IS NOT NULL
GROUP BY ALL
