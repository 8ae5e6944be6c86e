SELECT DISTINCT ON (country_code, sku)
    country_code, sku, snapshot_date, update_id, currency,
    price_local, sale_price_local, effective_price_local
FROM ${clean_updates}
WHERE snapshot_date IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL
ORDER BY snapshot_date DESC, record_source DESC NULLS FIRST, delivered_at DESC, update_id DESC
