SELECT
    row_number() OVER (ORDER BY count(*) DESC, category)::INT AS frequency_rank,
    category,
    count(*) AS row_count
FROM raw_prices
WHERE category IS NOT NULL
GROUP BY category
