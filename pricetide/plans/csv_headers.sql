-- The landing folder's CSV files with their column names.
SELECT file_name, string_split(regexp_replace(header_line, '^\s+|\s+$', '', 'g'), ',') AS names
FROM market_files
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
