-- Every raw row with its typed values and what cleaning makes of it.
WITH typed AS (
    SELECT
        *,
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS number_pattern,
        CASE WHEN regexp_full_match(trim(snapshot_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(trim(snapshot_date, ' ') AS DATE) END AS typed_date,
        CASE WHEN regexp_full_match(trim(price_local, ' '), number_pattern)
            THEN try_cast(price_local AS DECIMAL(18, 4)) END AS typed_price,
        CASE WHEN regexp_full_match(trim(sale_price_local, ' '), number_pattern)
            THEN try_cast(sale_price_local AS DECIMAL(18, 4)) END AS typed_sale_price
    FROM raw_prices
)
SELECT
    * EXCLUDE (number_pattern),
    CASE
        WHEN snapshot_date IS NOT NULL AND typed_date IS NULL THEN 'malformed'
        WHEN price_local <> 'None' AND typed_price IS NULL THEN 'malformed'
        WHEN sale_price_local <> 'None' AND typed_sale_price IS NULL THEN 'malformed'
        WHEN price_local = 'None' THEN 'sentinel'
        WHEN typed_price >= 100000 THEN 'capped'
        ELSE 'clean'
    END AS verdict
FROM typed
