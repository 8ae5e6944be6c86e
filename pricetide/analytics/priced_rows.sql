SELECT country_code, sku, currency_code, snapshot_date, effective_price_local AS price
FROM ${keyed_observations}
WHERE currency IS NOT NULL AND effective_price_local > 0
