-- The non-null employment figures, each once.
SELECT DISTINCT * FROM industry_reports WHERE employed IS NOT NULL
