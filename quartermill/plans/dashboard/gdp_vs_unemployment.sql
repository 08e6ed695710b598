SELECT territory_id, province, count(*) AS years, avg(gdp) AS mean_gdp, avg(rate) AS mean_rate
FROM (
    SELECT territory_id, province, year(quarter_start) AS year, avg(unemployment_rate) AS rate
    FROM (${current_rates})
    GROUP BY ALL
) rates
JOIN (${real_gdp}) output USING (territory_id, province, year)
GROUP BY ALL
