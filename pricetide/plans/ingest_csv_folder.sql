WITH files AS (
    SELECT
        file_name,
        regexp_replace(lower(file_name[1:-5]), '[^a-z0-9_]', '_', 'g') AS table_name,
        [lower(nullif(name, '')) FOR name IN headers.names] AS folded_names,
        count(is_well_formed) AS record_count,
        count(*) FILTER (NOT is_well_formed) AS malformed_count
    FROM ${csv_headers} AS headers
    LEFT JOIN ${landed_fields} USING (file_name)
    GROUP BY ALL
)
SELECT
    file_name,
    table_name,
    CASE
        WHEN malformed_count > 0 OR list_unique(folded_names) < len(folded_names) THEN 'rejected'
        WHEN table_name = '' OR count(*) OVER (PARTITION BY table_name) > 1 THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    len(folded_names)::INT AS column_count,
    record_count,
    malformed_count,
    if(status = 'loaded', record_count, NULL) AS loaded_rows
FROM files
