SELECT
    territory_id, quarter_start,
    max(amount) FILTER (category = 'Women') AS women_rate,
    max(amount) FILTER (category = 'Men') AS men_rate,
    women_rate - men_rate AS gap_pp
FROM indicator_reports
WHERE metric = 'unemployment_rate' AND category IN ('Women', 'Men') AND amount IS NOT NULL
GROUP BY territory_id, quarter_start
