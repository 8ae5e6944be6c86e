SELECT
    country_code, category, (sale_price_local < price_local) IS TRUE AS on_sale,
    count(*) AS row_count,
    count(*) FILTER (available_size_count = 0) AS sold_out_rows,
    count(*) FILTER (available_size_count = size_count) AS fully_stocked_rows,
    sum(available_size_count) / sum(size_count) AS availability
FROM ${coerce_numeric}
WHERE price_local > 0 AND size_count > 0 AND available_size_count BETWEEN 0 AND size_count
GROUP BY ALL
