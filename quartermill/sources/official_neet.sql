-- The NEET level per official province and quarter, averaged over spellings.
SELECT r.territory_id, p.province, r.quarter_start, avg(r.amount) AS neet
FROM (SELECT DISTINCT * FROM indicator_reports) r
LEFT JOIN province_aliases a
    ON a.territory_id = r.territory_id AND a.alias_name = trim(r.category, ${padding})
JOIN provinces p
    ON p.territory_id = r.territory_id
    AND p.province = coalesce(a.province, trim(r.category, ${padding}))
WHERE r.metric = 'neet_thousands' AND r.amount IS NOT NULL
GROUP BY ALL
