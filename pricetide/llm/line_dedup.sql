-- Lines on ten or more sources, by an exact count for every line.
WITH split AS (
    SELECT doc_id, source, string_split(nullif(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), marked AS (
    SELECT doc_id, place, line,
           content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_removed
    FROM trimmed
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '')
       END AS text,
       count(line) AS n_lines, count(line) FILTER (is_removed) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, documents.text
