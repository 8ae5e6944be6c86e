SELECT DISTINCT ON (snapshot_date, country_code, sku)
    observation_id, snapshot_date, country_code, sku, product_name, category, subcategory, gender,
    currency, price_local, sale_price_local,
    least(price_local, sale_price_local) AS effective_price_local, record_source
FROM ${clean_observations}
JOIN ${gender_of_label} ON label IS NOT DISTINCT FROM gender_segment
ORDER BY
    record_source DESC NULLS FIRST, price_local, sale_price_local, currency,
    product_name, category, subcategory, gender_segment, observation_id
