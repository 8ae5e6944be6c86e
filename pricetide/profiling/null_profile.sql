SELECT
    column_name,
    count(*) FILTER (cell IS NULL) AS null_count,
    100 * null_count / count(*) AS null_percent
FROM raw_prices
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (snapshot_date, country_code, sku, product_name))
GROUP BY column_name
HAVING null_count > 0
