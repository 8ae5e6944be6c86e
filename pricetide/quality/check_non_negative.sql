SELECT * FROM ${stage_prices} WHERE effective_price_local < 0
