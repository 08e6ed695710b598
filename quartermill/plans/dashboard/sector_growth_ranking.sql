SELECT *, if(growth_pct IS NULL, NULL, rank() OVER fastest_first)::INTEGER AS growth_rank
FROM (
    SELECT
        territory_id, sector, quarter_start,
        amount AS employed_thousands,
        100 * (amount / nullif(lag(amount, 4) OVER series, 0) - 1) AS growth_pct
    FROM (${published_sector_totals})
    WINDOW series AS (PARTITION BY territory_id, sector ORDER BY quarter_start)
    QUALIFY quarter_start = max(quarter_start) OVER (PARTITION BY territory_id)
)
WINDOW fastest_first AS (PARTITION BY territory_id ORDER BY round(growth_pct, 9) DESC NULLS LAST)
