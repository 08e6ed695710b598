SELECT *, 100 * employed / nullif(sum(employed) OVER (PARTITION BY territory_id), 0) AS share_pct
FROM (
    SELECT territory_id, sector, quarter_start, sum(employed) AS employed
    FROM (${latest_employment})
    GROUP BY ALL
)
