SELECT *, 100 * employed / nullif(sum(employed) OVER same_quarter, 0) AS share_pct
FROM (
    SELECT
        territory_id, sector, quarter_start, count(employed) AS provinces, sum(employed) AS employed
    FROM (SELECT DISTINCT * FROM industry_reports)
    GROUP BY ALL
)
WINDOW same_quarter AS (PARTITION BY territory_id, quarter_start)
