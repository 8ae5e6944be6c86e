SELECT * FROM ${stage_prices} WHERE price_local IS NULL
