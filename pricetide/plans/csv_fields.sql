-- Every record of the CSV files as a list of values, and whether it fits its header.
SELECT
    file_name,
    names,
    [
        if(starts_with(cell, '"'), replace(cell[2:-3], '""', '"'), nullif(cell[1:-2], ''))
        FOR cell IN regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",]*),')
    ] AS fields,
    regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
        AND len(fields) = len(names) AS is_well_formed
FROM market_file_records
JOIN ${csv_headers} USING (file_name)
