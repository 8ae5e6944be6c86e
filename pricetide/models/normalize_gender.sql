SELECT DISTINCT gender_segment, gender
FROM raw_prices
JOIN ${gender_of_label} ON label IS NOT DISTINCT FROM gender_segment
