SELECT
    date_trunc('month', date_day)::DATE AS month_start, country_code, category,
    count(*) AS row_count,
    count(*) FILTER (discount_amount > 0) AS discounted_rows,
    discounted_rows / row_count AS discounted_share,
    avg(discount_percentage_local) FILTER (discount_amount > 0) AS avg_depth,
    avg(discount_amount_usd) AS avg_discount_usd
FROM ${price_report}
WHERE date_day IS NOT NULL AND price_local > 0 AND effective_price_local >= 0
GROUP BY 1, 2, 3
