-- Like csv_fields, but with each file's text joined and cut again at line ends outside quotes.
WITH bodies AS (
    SELECT file_name, string_agg(record_text || chr(10), '' ORDER BY record_id) AS body
    FROM market_file_records
    GROUP BY file_name
),
cut AS (
    SELECT
        file_name,
        unnest(regexp_extract_all(
            body, replace('F(?:,F)*(?:\n|\z)', 'F', '(?:"(?:[^"]|"")*(?:"[^,\n]*|\z)|[^,\n]*)')
        )) AS record
    FROM bodies
),
market_file_records AS (
    SELECT file_name, regexp_replace(record, '\r?\n\z', '') AS record_text FROM cut WHERE record <> ''
)
SELECT * FROM ${csv_fields}
