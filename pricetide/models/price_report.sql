SELECT
    date_day, category, product_name, sku, gender, country_code,
    price_local, effective_price_local, price_usd, effective_price_usd,
    discount_amount, discount_amount_usd, discount_percentage_local
FROM ${fct_daily_prices}
JOIN ${dim_product} USING (product_key)
JOIN ${dim_geography} USING (geography_key)
