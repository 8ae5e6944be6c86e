SELECT
    md5(coalesce(snapshot_date, ${null_key_part})
        || '-' || coalesce(country_code, ${null_key_part})
        || '-' || coalesce(sku, ${null_key_part})) AS observation_id,
    typed_date AS snapshot_date, country_code, sku, product_name, category, subcategory,
    trim(gender_segment, ' ') AS gender_segment, currency,
    typed_price AS price_local, typed_sale_price AS sale_price_local, record_source
FROM ${screened_feed}
WHERE verdict = 'clean'
