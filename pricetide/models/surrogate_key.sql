SELECT
    snapshot_date, country_code, sku,
    md5(coalesce(snapshot_date, ${null_key_part})
        || '-' || coalesce(country_code, ${null_key_part})
        || '-' || coalesce(sku, ${null_key_part})) AS observation_id
FROM raw_prices
