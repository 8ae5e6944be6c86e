SELECT
    count(*) AS total_rows,
    count(DISTINCT [snapshot_date, country_code, sku]) AS distinct_keys,
    total_rows - distinct_keys AS surplus_rows,
    count(DISTINCT gender_segment) AS gender_labels,
    count(DISTINCT subcategory) AS subcategories,
    count(*) FILTER (sale_price_local > price_local) AS sale_above_list,
    count(*) FILTER (coalesce(price_local, 0) = 0) AS zero_or_missing_price
FROM ${coerce_numeric}
