WITH rates AS (${current_rates}),
spells AS (
    SELECT territory_id, province, count(*) AS length, min(quarter_start) AS spell_start
    FROM (
        SELECT *, year(quarter_start) * 4 + quarter(quarter_start) - row_number() OVER (
            PARTITION BY territory_id, province ORDER BY quarter_start
        ) AS spell
        FROM rates
        WHERE unemployment_rate > 38
    )
    GROUP BY territory_id, province, spell
    QUALIFY row_number() OVER (
        PARTITION BY territory_id, province ORDER BY length DESC, spell_start
    ) = 1
),
counts AS (
    SELECT
        territory_id, province,
        count(*) AS quarters,
        count(*) FILTER (unemployment_rate < 22) AS quarters_low,
        count(*) FILTER (unemployment_rate > 38) AS quarters_high,
        CASE
            WHEN max(unemployment_rate) < 22 THEN 'always_low'
            WHEN min(unemployment_rate) > 38 THEN 'always_high'
            ELSE 'mixed'
        END AS band
    FROM rates
    GROUP BY ALL
)
SELECT counts.*, coalesce(length, 0) AS longest_high_spell, spell_start
FROM counts LEFT JOIN spells USING (territory_id, province)
