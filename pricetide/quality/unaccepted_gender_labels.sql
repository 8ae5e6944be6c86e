SELECT gender_segment, count(*) AS row_count, gender
FROM raw_prices
JOIN ${gender_of_label} ON label = gender_segment
WHERE gender_segment NOT IN ('MEN', 'WOMEN', 'UNISEX', 'KIDS', 'OTHER')
GROUP BY ALL
