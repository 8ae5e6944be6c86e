-- Where the three base phrases stand, by looking at the words after every word.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), phrases AS (
    SELECT *, word || ' ' || lead(word) OVER onward AS pair, pair || ' ' || lead(word, 2) OVER onward AS triple
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), labelled AS (
    SELECT *, CASE WHEN pair = 'cc by' THEN 'cc-by'
                   WHEN triple = 'general public license' THEN 'gpl'
                   WHEN triple = 'all rights reserved' THEN 'reserved' END AS label
    FROM phrases
)
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id)
GROUP BY doc_id
