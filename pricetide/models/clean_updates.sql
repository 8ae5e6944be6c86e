-- The messages that cleaning keeps, each once, with gender and effective price.
WITH raw_prices AS (SELECT DISTINCT * FROM price_updates)
SELECT
    update_id, delivered_at, typed_date AS snapshot_date, country_code, sku,
    product_name, category, subcategory, gender, currency,
    typed_price AS price_local, typed_sale_price AS sale_price_local,
    least(typed_price, typed_sale_price) AS effective_price_local, record_source
FROM ${screened_feed}
JOIN ${gender_of_label} ON label IS NOT DISTINCT FROM gender_segment
WHERE verdict = 'clean'
