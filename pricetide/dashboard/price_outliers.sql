WITH box_values AS ${prices_with_quartiles}
SELECT date_day, country_code, sku, category, gender, effective_price_usd, side
FROM ${boxed_values}
WHERE side IS NOT NULL
