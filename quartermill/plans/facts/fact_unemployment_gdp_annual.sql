SELECT *, constant_price_rand * 1000000 / nullif(employed, 0) / 1000 AS gdp_per_employed_person
FROM (
    SELECT
        territory_id, release_id, province, year(date)::INTEGER AS year,
        avg(unemployment_rate) AS unemployment_rate,
        avg(absorption_rate) AS absorption_rate,
        avg(employed) AS employed,
        avg(labour_force) AS labour_force,
        avg(working_age_population) AS working_age_population
    FROM (${printed_labour})
    GROUP BY ALL
) labour
JOIN (${fact_provincial_gdp}) gdp USING (territory_id, release_id, province, year)
