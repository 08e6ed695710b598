WITH printed AS (
    SELECT doc_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), numbered AS (
    SELECT *, count(content) OVER (PARTITION BY doc_id ORDER BY part_no) AS line_no
    FROM (SELECT *, nullif(trim(part, E' \t\f\r' || chr(11)), '') AS content FROM printed)
), lines AS (
    SELECT doc_id, line_no, any_value(content) AS content,
        string_agg(part, chr(10) ORDER BY part_no) AS printed
    FROM numbered GROUP BY doc_id, line_no
), paired AS (
    SELECT *, lead(content) OVER (PARTITION BY doc_id ORDER BY line_no) AS next FROM lines
), seen AS (
    SELECT *,
        row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1 AS line_seen,
        count(*) OVER (PARTITION BY content) AS copies,
        len(regexp_extract_all(content, '[^\x20\x09-\x0D]{1,8}')) AS n_words,
        row_number() OVER (PARTITION BY content, next ORDER BY doc_id, line_no) > 1
            AND content IS NOT NULL AND next IS NOT NULL AS pair_seen
    FROM paired
), judged AS (
    SELECT *, pair_seen
        OR (line_seen AND coalesce(length(content) >= 40 OR (n_words - 1) * copies >= 20, false))
        OR lag(pair_seen, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS removed
    FROM seen
), edited AS (
    SELECT doc_id, count(content) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
        count(*) FILTER (removed AND NOT follows_removed) AS n_runs,
        coalesce(string_agg(printed, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS kept
    FROM (
        SELECT *,
            lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS follows_removed
        FROM judged
    ) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(n_runs, 0) AS n_runs, kept AS text
FROM documents LEFT JOIN edited USING (doc_id)
