WITH listed AS (SELECT * FROM ${keyed_observations} WHERE price_local > 0),
usual AS (
    SELECT
        country_code, sku, currency_code,
        list(price_local ORDER BY price_local)[(count(*) + 1) // 2] AS usual_price
    FROM listed
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    snapshot_date, country_code, sku, currency_code, price_local, usual_price,
    if(price_local > usual_price, 'high', 'low') AS side
FROM listed
JOIN usual USING (country_code, sku, currency_code)
WHERE price_local >= 5 * usual_price OR 5 * price_local <= usual_price
