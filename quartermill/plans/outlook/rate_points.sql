-- The current unemployment rates as points(series, date, y).
SELECT struct_pack(territory_id, province) AS series, quarter_start AS date, unemployment_rate AS y
FROM (${current_rates})
WHERE year(quarter_start) >= 2015
