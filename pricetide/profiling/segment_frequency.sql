SELECT
    row_number() OVER (ORDER BY count(*) DESC, gender_segment NULLS LAST)::INT AS frequency_rank,
    gender_segment,
    count(*) AS row_count
FROM raw_prices
GROUP BY gender_segment
