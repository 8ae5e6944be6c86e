-- The gender of each label in the feed, trimmed or not.
SELECT
    label,
    CASE
        WHEN regexp_full_match(label, ' *(MEN|WOMEN) *') THEN trim(label, ' ')
        WHEN regexp_full_match(label, ' *(MEN\|WOMEN|WOMEN\|MEN) *') THEN 'UNISEX'
        WHEN regexp_matches(label, 'BOYS|GIRLS') THEN 'KIDS'
        ELSE 'OTHER'
    END AS gender
FROM (SELECT DISTINCT unnest([gender_segment, trim(gender_segment, ' ')]) AS label FROM raw_prices)
