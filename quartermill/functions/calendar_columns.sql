-- The calendar columns of a column named date.
year(date)::INTEGER AS year,
quarter(date)::INTEGER AS quarter,
'Q' || quarter(date) || ' ' || year(date) AS quarter_label
