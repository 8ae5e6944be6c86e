SELECT snapshot_date, country_code, sku, upper(trim(currency, ' ')) AS currency_code
FROM ${dedup_observations}
ANTI JOIN fx_rates ON upper(trim(currency, ' ')) = upper(trim(fx_rates.currency_code, ' '))
WHERE upper(trim(currency, ' ')) <> 'USD'
