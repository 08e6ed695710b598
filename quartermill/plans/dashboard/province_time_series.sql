SELECT
    territory_id, province, quarter_start,
    'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
    (year(quarter_start) * 10 + quarter(quarter_start))::INTEGER AS quarter_sort,
    unemployment_rate,
    row_number() OVER (PARTITION BY territory_id ORDER BY province, quarter_start) AS position
FROM (${current_labour}) labour JOIN provinces USING (territory_id, province)
