SELECT date_day, count(*) AS row_count, avg(effective_price_usd) AS avg_price_usd
FROM ${price_report}
WHERE date_day IS NOT NULL
GROUP BY ALL
