SELECT text, count(*) AS row_count, amount
FROM (
    SELECT
        unnest([price_local, sale_price_local]) AS text,
        unnest([typed_price, typed_sale_price]) AS amount
    FROM ${screened_feed}
)
GROUP BY ALL
