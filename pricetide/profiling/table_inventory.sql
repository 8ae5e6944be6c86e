SELECT table_name, column_count, loaded_rows AS row_count
FROM ${ingest_csv_folder}
WHERE status = 'loaded'
