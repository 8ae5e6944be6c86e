SELECT
    snapshot_date, country_code, sku, price_local, sale_price_local,
    list_min([price_local, sale_price_local]) AS effective_price_local
FROM ${clean_observations}
