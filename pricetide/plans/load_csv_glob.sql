WITH records AS (
    SELECT [lower(name) FOR name IN names] AS names, fields FROM ${csv_fields} WHERE is_well_formed
),
cells AS (
    SELECT column_name, fields, fields[list_position(names, column_name)] AS cell
    FROM (SELECT DISTINCT lower(unnest(names)) AS column_name FROM ${csv_headers})
    LEFT JOIN records ON TRUE
    WHERE column_name <> ''
)
SELECT
    column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(
            regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        ) THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
            AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
        ELSE 'string'
    END AS data_type,
    count(fields) AS row_count,
    count(cell) AS non_null_count,
    CASE data_type
        WHEN 'bigint' THEN count(DISTINCT try_cast(cell AS BIGINT))
        WHEN 'double' THEN count(DISTINCT try_cast(cell AS DOUBLE))
        ELSE count(DISTINCT cell)
    END AS distinct_count
FROM cells
GROUP BY column_name
