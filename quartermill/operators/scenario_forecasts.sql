-- The three scenarios of each line through points(series, date, y).
SELECT
    series.*,
    date,
    ${calendar_columns},
    round(rate, 2) AS projected_rate,
    round(least(rate + variant.width * margin, 100), 2) AS projected_rate_upper,
    round(greatest(rate - variant.width * margin, 0), 2) AS projected_rate_lower,
    true AS is_projection,
    variant.name AS scenario
FROM (
    SELECT
        *,
        least(
            greatest(least(greatest(line, 0), 100) + abs(q) * step * variant.drift, 0), 100
        ) AS rate
    FROM (
        SELECT *, unnest([
            {name: 'Baseline', drift: 0.0, width: 1.0},
            {name: 'Optimistic', drift: -0.2, width: 0.7},
            {name: 'Pessimistic', drift: 0.3, width: 1.3}
        ]) AS variant
        FROM (${forecast_steps})
    )
)
