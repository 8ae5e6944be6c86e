-- Observations whose date, country and SKU are all known, with their normalised currency.
SELECT *, upper(trim(currency, ' ')) AS currency_code
FROM ${dedup_observations}
WHERE snapshot_date IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL
