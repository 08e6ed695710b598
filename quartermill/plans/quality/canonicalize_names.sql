WITH resolved AS (
    SELECT
        r.territory_id,
        r.category AS raw_name,
        coalesce(a.province, trim(r.category, ${padding})) AS province,
        a.province IS NOT NULL AS is_alias,
        count(DISTINCT r.quarter_start) AS quarters
    FROM indicator_reports r
    LEFT JOIN province_aliases a
        ON a.territory_id = r.territory_id AND a.alias_name = trim(r.category, ${padding})
    WHERE r.metric = 'neet_thousands'
    GROUP BY ALL
)
SELECT
    territory_id, raw_name, province,
    CASE
        WHEN province = 'All provinces' THEN 'total'
        WHEN province_no IS NULL THEN 'unknown'
        WHEN is_alias THEN 'alias'
        ELSE 'official'
    END AS status,
    quarters
FROM resolved LEFT JOIN provinces USING (territory_id, province)
