SELECT * FROM raw_prices WHERE sku = 'GC0000000-000'
