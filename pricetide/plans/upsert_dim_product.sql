WITH stored AS ${dim_product},
merged AS (
    SELECT
        md5(coalesce(sku, ${null_key_part})) AS product_key,
        sku,
        max(COLUMNS(['product_name', 'category', 'subcategory', 'gender']))
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM ${clean_updates})
    GROUP BY sku
)
SELECT
    merged.*,
    CASE
        WHEN stored.product_key IS NULL THEN 'inserted'
        WHEN stored IS DISTINCT FROM merged THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM merged
LEFT JOIN stored ON stored.product_key = merged.product_key
