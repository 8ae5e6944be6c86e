WITH verdicts AS (
    SELECT *, unnest([
        ('not_null', 'snapshot_date', snapshot_date IS NULL),
        ('not_null', 'country_code', country_code IS NULL),
        ('not_null', 'sku', sku IS NULL),
        ('not_null', 'price_local', price_local IS NULL),
        ('not_null', 'effective_price_local', effective_price_local IS NULL),
        ('not_null', 'currency', currency IS NULL),
        ('non_negative', 'effective_price_local', effective_price_local < 0)
    ]) AS verdict
    FROM ${stage_prices}
)
SELECT
    verdict[1] AS check_name, verdict[2] AS column_name, observation_id,
    snapshot_date, country_code, sku, currency, price_local, effective_price_local, record_source
FROM verdicts
WHERE verdict[3]
