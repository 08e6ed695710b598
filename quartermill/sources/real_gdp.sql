-- Each province's mean estimate of GDP at constant prices, per year.
SELECT territory_id, province, gdp_year AS year, avg(amount) AS gdp
FROM gdp_reports
WHERE metric = 'constant_price_rand' AND amount IS NOT NULL
GROUP BY ALL
