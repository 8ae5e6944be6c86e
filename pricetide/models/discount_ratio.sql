SELECT
    snapshot_date, country_code, sku,
    if(price_local > 0, 1 - effective_price_local / price_local, 0) AS discount_ratio
FROM ${dedup_observations}
