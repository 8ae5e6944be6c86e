WITH repeated AS (
    SELECT sku FROM raw_prices GROUP BY snapshot_date, country_code, sku HAVING count(*) > 1
)
SELECT * FROM raw_prices WHERE sku = (SELECT min(sku) FROM repeated)
