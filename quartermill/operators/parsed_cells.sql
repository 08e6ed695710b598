-- Each cell once, with its trimmed text and its number without and with inner spaces allowed.
SELECT
    *,
    CASE
        WHEN regexp_full_match(trimmed, ${decimal_pattern})
            AND isfinite(try_cast(trimmed AS DOUBLE))
        THEN try_cast(trimmed AS DOUBLE)
    END AS number,
    CASE
        WHEN regexp_full_match(unspaced, ${decimal_pattern})
            AND isfinite(try_cast(unspaced AS DOUBLE))
        THEN try_cast(unspaced AS DOUBLE)
    END AS spaced_number
FROM (
    SELECT DISTINCT
        *,
        trim(cell_text, ${padding}) AS trimmed,
        trim(replace(cell_text, ' ', ''), ${padding}) AS unspaced
    FROM sheet_cells
)
