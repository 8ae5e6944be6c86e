WITH loaded AS (
    SELECT table_name, file_name, names
    FROM ${ingest_csv_folder}
    JOIN ${csv_headers} USING (file_name)
    WHERE status = 'loaded' AND starts_with(table_name, 'market_')
),
cells AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(names))) FROM loaded)) AS column_name
    FROM loaded
)
SELECT
    column_name, table_name,
    if(list_contains(cells.names, column_name), 'string', NULL) AS data_type,
    if(data_type IS NULL, NULL, count(fields[list_position(cells.names, column_name)]))
        AS non_null_count
FROM cells
LEFT JOIN ${landed_fields} USING (file_name)
GROUP BY column_name, table_name, data_type
