WITH rates AS (${current_rates}),
axis AS (
    SELECT
        territory_id, province,
        unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE
            AS quarter_start
    FROM rates
    GROUP BY territory_id, province
)
SELECT
    axis.*,
    rates.unemployment_rate,
    rates.quarter_start AS source_quarter,
    rates.quarter_start < axis.quarter_start AS is_filled
FROM axis ASOF JOIN rates USING (territory_id, province, quarter_start)
