SELECT snapshot_date, country_code, sku, currency, COLUMNS('price_(local|usd)$')
FROM ${stage_prices}
