SELECT
    territory_id, sector, quarter_start, provincial_sum,
    amount AS published_total,
    round(provincial_sum - amount, 6) AS difference,
    CASE
        WHEN amount IS NULL THEN 'no_total'
        WHEN provincial_sum IS NULL THEN 'no_provinces'
        WHEN abs(difference) <= 0.01 * abs(amount) + 0.000001 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM (
    SELECT territory_id, sector, quarter_start, sum(employed) AS provincial_sum
    FROM (${reported_employment})
    GROUP BY ALL
) sums
FULL JOIN (${published_sector_totals}) totals USING (territory_id, sector, quarter_start)
