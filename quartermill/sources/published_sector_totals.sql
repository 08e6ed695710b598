-- The non-null territory-wide sector totals, each once.
SELECT DISTINCT territory_id, category AS sector, quarter_start, amount
FROM indicator_reports
WHERE metric = 'employed_thousands' AND amount IS NOT NULL
