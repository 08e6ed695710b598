WITH labour AS (${current_labour}),
provincial AS (
    SELECT territory_id, province, avg(unemployment_rate) AS rate
    FROM labour WHERE unemployment_rate IS NOT NULL GROUP BY ALL
),
trends AS (${fact_trend_summary})
SELECT *
FROM (SELECT territory_id, avg(unemployment_rate) AS mean_rate FROM labour GROUP BY ALL)
FULL JOIN (
    SELECT
        territory_id,
        max(rate) - min(rate) AS provincial_gap_pp,
        first(province ORDER BY round(rate, 9) DESC, province) AS highest_province,
        first(province ORDER BY round(rate, 9), province) AS lowest_province
    FROM provincial GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, avg(gap_pp) AS youth_gap_pp FROM (${youth_gap}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, slope_per_quarter_pp AS youth_gap_slope_pp FROM (${youth_gap_trend})
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, avg(gap_pp) AS gender_gap_pp FROM (${gender_gap}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT
        territory_id,
        max(mean_gap_pp) FILTER (phase = 'contraction') AS gender_gap_in_contraction_pp,
        max(mean_gap_pp) FILTER (phase = 'growth') AS gender_gap_in_growth_pp
    FROM (${gender_gap_in_contractions}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, coalesce(
        string_agg(DISTINCT sector, '|' ORDER BY sector) FILTER (sector_pattern = 'all_down'), ''
    ) AS shrinking_everywhere
    FROM (${sector_change_since}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, coalesce(
        string_agg(sector, '|' ORDER BY sector) FILTER (always_growing), ''
    ) AS always_growing
    FROM (${sector_growth_consistency}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT
        territory_id,
        count(*) FILTER (trend_direction = 'Worsening') AS provinces_worsening,
        count(*) FILTER (trend_direction = 'Improving') AS provinces_improving
    FROM trends GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT
        territory_id,
        count(*) FILTER (verdict = 'rising') AS significantly_rising,
        count(*) FILTER (verdict = 'falling') AS significantly_falling
    FROM (${trend_significance}) GROUP BY ALL
) USING (territory_id)
FULL JOIN (
    SELECT territory_id, array_to_string(
        list(province ORDER BY projected_rate_2yrs DESC, province)[1:3], '|'
    ) AS worst_outlooks
    FROM trends WHERE trend_direction = 'Worsening' GROUP BY ALL
) USING (territory_id)
