SELECT
    snapshot_date, country_code, sku,
    price_local::DECIMAL(19, 4) - effective_price_local AS discount_amount,
    price_usd - effective_price_usd AS discount_amount_usd
FROM ${stage_prices}
