SELECT
    file_name,
    fields[list_position(names, 'snapshot_date')] AS snapshot_date,
    fields[list_position(names, 'country_code')] AS country_code,
    fields[list_position(names, 'sku')] AS sku,
    fields[list_position(names, 'product_name')] AS product_name,
    fields[list_position(names, 'category')] AS category,
    fields[list_position(names, 'subcategory')] AS subcategory,
    fields[list_position(names, 'gender_segment')] AS gender_segment,
    fields[list_position(names, 'currency')] AS currency,
    fields[list_position(names, 'price_local')] AS price_local,
    fields[list_position(names, 'sale_price_local')] AS sale_price_local,
    fields[list_position(names, 'discount_pct')] AS discount_pct,
    fields[list_position(names, 'size_count')] AS size_count,
    fields[list_position(names, 'available_size_count')] AS available_size_count,
    fields[list_position(names, 'record_source')] AS record_source
FROM ${csv_fields}
WHERE is_well_formed
