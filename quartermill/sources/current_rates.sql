-- The current reports that hold an unemployment rate.
SELECT * FROM (${current_labour}) WHERE unemployment_rate IS NOT NULL
