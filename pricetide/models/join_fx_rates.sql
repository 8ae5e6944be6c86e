SELECT snapshot_date, country_code, sku, currency, to_usd_rate
FROM ${dedup_observations}
LEFT JOIN fx_rates ON upper(trim(currency, ' ')) = upper(trim(currency_code, ' '))
