SELECT snapshot_date, country_code, sku, min(effective_price_usd) AS price
FROM ${stage_prices}
WHERE snapshot_date IS NOT NULL AND country_code IS NOT NULL AND sku IS NOT NULL
    AND effective_price_usd > 0
GROUP BY ALL
