WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS body
    FROM documents
), occurrences AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 2)
               // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, coalesce(found, 0) AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS found FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), distances AS (
    SELECT a.lang, a.source, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
