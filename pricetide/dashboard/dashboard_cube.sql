SELECT
    grouping(date_day, country_code, category, gender)::INT AS rolled_up,
    date_day, country_code, category, gender,
    count(*) AS row_count,
    count(DISTINCT sku) AS sku_count,
    avg(effective_price_usd) AS avg_price_usd,
    avg(discount_amount_usd) AS avg_discount_usd
FROM ${price_report}
GROUP BY CUBE (date_day, country_code, category, gender)
HAVING row_count > 0
