SELECT
    * EXCLUDE (price),
    lag(snapshot_date) OVER series AS previous_date,
    lag(price) OVER series AS previous_price,
    price AS new_price,
    (new_price - previous_price) / previous_price AS change_ratio
FROM ${priced_rows}
WINDOW series AS (PARTITION BY country_code, sku, currency_code ORDER BY snapshot_date)
QUALIFY new_price <> previous_price
