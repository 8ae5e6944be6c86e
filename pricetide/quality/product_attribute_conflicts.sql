SELECT
    sku,
    count(DISTINCT seen.product_name) AS name_count,
    count(DISTINCT seen.category) AS category_count,
    count(DISTINCT seen.subcategory) AS subcategory_count,
    count(DISTINCT seen.gender) AS gender_count,
    bool_and([seen.product_name, seen.category, seen.subcategory, seen.gender]
        IS DISTINCT FROM [dim.product_name, dim.category, dim.subcategory, dim.gender]) AS is_blend
FROM ${dedup_observations} AS seen
JOIN ${dim_product} AS dim USING (sku)
GROUP BY sku
HAVING greatest(name_count, category_count, subcategory_count, gender_count) > 1
