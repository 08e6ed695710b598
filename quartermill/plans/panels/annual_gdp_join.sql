SELECT *, constant_price_rand * 1000000 / nullif(employed, 0) / 1000 AS gdp_per_employed_person
FROM (${annual_rollup}) labour
JOIN (SELECT * RENAME (gdp_year AS year) FROM (${gdp_metric_pivot})) gdp
    USING (territory_id, province, year)
