WITH counts AS (
    SELECT unnest(['top', 'bottom']) AS list_name, subcategory, count(*) AS row_count
    FROM raw_prices
    GROUP BY subcategory
)
SELECT
    list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY if(list_name = 'top', -row_count, row_count), subcategory NULLS LAST
    )::INT AS list_rank,
    subcategory,
    row_count
FROM counts
QUALIFY list_rank <= 20
