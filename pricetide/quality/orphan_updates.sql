WITH messages AS ${clean_updates},
needed (update_id, missing_from, missing_key) AS (
    SELECT update_id, 'dim_product', md5(coalesce(sku, ${null_key_part})) FROM messages
    UNION ALL
    SELECT
        update_id, 'dim_geography',
        md5(coalesce(country_code, ${null_key_part}) || '-' || coalesce(currency, ${null_key_part}))
    FROM messages
),
known (missing_from, missing_key) AS (
    SELECT 'dim_product', product_key FROM ${dim_product}
    UNION ALL
    SELECT 'dim_geography', geography_key FROM ${dim_geography}
)
SELECT * FROM needed ANTI JOIN known USING (missing_from, missing_key)
