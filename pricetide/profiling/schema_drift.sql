SELECT
    column_name,
    count(data_type) AS present_count,
    count(*) - present_count AS missing_count,
    string_agg(table_name, ',' ORDER BY table_name) FILTER (data_type IS NULL) AS missing_tables
FROM ${schema_matrix}
GROUP BY column_name
HAVING missing_count > 0
