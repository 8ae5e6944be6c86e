WITH inventory AS (
    SELECT * FROM ${price_report}
    WHERE country_code IS NOT NULL
    QUALIFY date_day = max(date_day) OVER (PARTITION BY country_code)
),
candidates AS (
    SELECT country_code, category, date_day, sku, product_name, max(effective_price_usd) AS price
    FROM inventory
    WHERE sku IS NOT NULL AND category IS NOT NULL AND effective_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT
    country_code, category,
    row_number() OVER (PARTITION BY country_code, category ORDER BY price DESC, sku)::INT
        AS price_rank,
    date_day, sku, product_name, price AS effective_price_usd
FROM candidates
QUALIFY price_rank <= 10
