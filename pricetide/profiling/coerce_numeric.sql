WITH parsed AS (
    SELECT *, [
        CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE)
        END
        FOR cell IN [price_local, sale_price_local, discount_pct, size_count, available_size_count]
    ] AS numbers
    FROM raw_prices
)
SELECT * EXCLUDE (numbers) REPLACE (
    numbers[1] AS price_local,
    numbers[2] AS sale_price_local,
    numbers[3] AS discount_pct,
    numbers[4] AS size_count,
    numbers[5] AS available_size_count
)
FROM parsed
