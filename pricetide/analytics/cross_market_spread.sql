SELECT
    snapshot_date, sku,
    count(*) AS market_count,
    first(country_code ORDER BY price, country_code) AS cheapest_country,
    min(price) AS min_price_usd,
    first(country_code ORDER BY price DESC, country_code) AS dearest_country,
    max(price) AS max_price_usd,
    max(price) / min(price) AS spread_ratio
FROM ${offers}
GROUP BY ALL
HAVING market_count > 1
