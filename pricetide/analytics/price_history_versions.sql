WITH marked AS (
    SELECT
        *,
        (product_name, currency_code, price_local, sale_price_local) AS state,
        state IS DISTINCT FROM lag(state) OVER listing AS is_start
    FROM ${keyed_observations}
    WINDOW listing AS (PARTITION BY country_code, sku ORDER BY snapshot_date)
),
numbered AS (
    SELECT
        *,
        count_if(is_start) OVER (PARTITION BY country_code, sku ORDER BY snapshot_date)::INT
            AS version_no
    FROM marked
)
SELECT
    country_code, sku, version_no, product_name, currency_code, price_local, sale_price_local,
    min(snapshot_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY country_code, sku ORDER BY version_no) AS valid_to,
    max(snapshot_date) AS last_seen
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7
