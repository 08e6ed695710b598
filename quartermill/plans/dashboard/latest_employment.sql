-- The employment figures of each territory's latest quarter that has any.
SELECT * FROM (${reported_employment})
QUALIFY quarter_start = max(quarter_start) OVER (PARTITION BY territory_id)
