SELECT *, if(units_per_usd > 0, 1 / units_per_usd, 0) AS to_usd_rate
FROM ${parse_fx_payloads}
