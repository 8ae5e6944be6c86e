WITH report AS (SELECT *, effective_price_usd AS price FROM ${price_report}),
genders AS (SELECT gender, count(*) AS n FROM report GROUP BY ALL ORDER BY n DESC, gender LIMIT 1)
SELECT
    count(*) AS total_records,
    avg(price) AS avg_price_usd,
    count(DISTINCT category) AS category_count,
    (
        SELECT category FROM report WHERE category IS NOT NULL AND price IS NOT NULL
        GROUP BY category ORDER BY avg(price) DESC, category LIMIT 1
    ) AS leader_category,
    (SELECT gender FROM genders) AS top_gender,
    coalesce((SELECT n FROM genders), 0) AS top_gender_rows,
    stddev_samp(price) AS price_stddev_usd,
    count(DISTINCT country_code) AS country_count,
    avg(discount_amount_usd) AS avg_discount_usd,
    max(date_day) AS latest_date,
    avg(price) FILTER (date_day = (SELECT max(date_day) FROM report)) AS latest_avg_price_usd
FROM report
