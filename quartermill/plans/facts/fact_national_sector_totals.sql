WITH totals AS (
    SELECT territory_id, release_id, category AS sector, date, number
    FROM (${readings})
    WHERE sheet = 'Table3.1' AND number IS NOT NULL
),
latest AS (
    SELECT * FROM totals QUALIFY date = max(date) OVER (PARTITION BY territory_id, release_id)
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY territory_id, release_id ORDER BY -number) AS place
    FROM latest
),
ranks AS (
    SELECT
        territory_id, release_id, sector,
        floor(avg(place) OVER (PARTITION BY territory_id, release_id, number))::INTEGER AS place
    FROM places
)
SELECT
    territory_id, release_id, sector, date,
    ${calendar_columns},
    number AS employed_thousands,
    100 * (number / nullif(lag(number, 4) OVER series, 0) - 1) AS employed_yoy_growth,
    100 * number / nullif(sum(number) OVER same_date, 0) AS sector_share_pct,
    place AS rank_by_employment
FROM totals LEFT JOIN ranks USING (territory_id, release_id, sector)
WINDOW
    series AS (PARTITION BY territory_id, release_id, sector ORDER BY date),
    same_date AS (PARTITION BY territory_id, release_id, date)
