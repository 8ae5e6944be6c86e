WITH names AS (
    SELECT product_name, max(effective_price_usd) AS max_price_usd
    FROM ${price_report}
    WHERE product_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY max_price_usd DESC NULLS LAST, product_name)::INT AS price_rank,
    *
FROM names
QUALIFY price_rank <= 10
