WITH industry AS (${reported_employment}),
latest AS (
    SELECT * FROM industry
    QUALIFY quarter_start = max(quarter_start) OVER (PARTITION BY territory_id, province)
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY territory_id, province ORDER BY -employed) AS place
    FROM latest
),
ranks AS (
    SELECT
        territory_id, province, sector,
        floor(avg(place) OVER (PARTITION BY territory_id, province, employed))::INTEGER AS place
    FROM places
)
SELECT
    territory_id, province, sector, quarter_start, employed,
    100 * (employed / nullif(lag(employed, 4) OVER series, 0) - 1) AS employed_yoy_growth,
    100 * employed / nullif(sum(employed) OVER same_quarter, 0) AS sector_share_pct,
    place AS rank_by_employment
FROM industry LEFT JOIN ranks USING (territory_id, province, sector)
WINDOW
    series AS (PARTITION BY territory_id, province, sector ORDER BY quarter_start),
    same_quarter AS (PARTITION BY territory_id, province, quarter_start)
