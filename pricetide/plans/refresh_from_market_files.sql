WITH raw_prices AS ${read_raw_csv}
SELECT
    date_day, country_code,
    count(*) AS row_count,
    count(DISTINCT product_name) AS product_names,
    avg(effective_price_usd) AS avg_price_usd
FROM ${price_report}
GROUP BY ALL
