WITH offered AS ${offers}
SELECT
    a.country_code AS country_a,
    b.country_code AS country_b,
    count(*) AS shared_offers,
    count(DISTINCT sku) AS shared_skus,
    geomean(a.price / b.price) AS price_ratio
FROM offered AS a
JOIN offered AS b USING (snapshot_date, sku)
WHERE a.country_code < b.country_code
GROUP BY ALL
