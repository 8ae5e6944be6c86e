SELECT
    observation_id,
    count(*) AS row_count,
    count(DISTINCT [record_source]) AS source_count,
    count(DISTINCT [price_local, sale_price_local]) AS price_variants
FROM ${clean_observations}
GROUP BY observation_id
HAVING row_count > 1
