SELECT
    territory_id, province, quarter_start,
    sum(employed) FILTER (sector = 'Agriculture') AS agriculture,
    sum(employed) FILTER (sector = 'Mining') AS mining,
    sum(employed) FILTER (sector = 'Manufacturing') AS manufacturing,
    sum(employed) FILTER (sector = 'Utilities') AS utilities,
    sum(employed) FILTER (sector = 'Construction') AS construction,
    sum(employed) FILTER (sector = 'Trade') AS trade,
    sum(employed) FILTER (sector = 'Transport') AS transport,
    sum(employed) FILTER (sector = 'Finance') AS finance,
    sum(employed) FILTER (sector = 'Community and social services')
        AS community_and_social_services,
    sum(employed) FILTER (sector = 'Private households') AS private_households,
    sum(employed) AS total
FROM (${latest_employment})
GROUP BY ALL
