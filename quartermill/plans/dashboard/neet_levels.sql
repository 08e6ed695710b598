SELECT
    territory_id, province,
    count(*) AS quarters,
    avg(neet) AS mean_neet,
    max(quarter_start) AS latest_quarter,
    arg_max(neet, quarter_start) AS latest_neet
FROM (${official_neet})
GROUP BY ALL
