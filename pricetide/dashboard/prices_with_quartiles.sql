-- Priced report rows with the quartiles of their category and gender, at positions np + 1/2.
WITH priced AS (
    SELECT *, [category, gender] AS grp, effective_price_usd AS value
    FROM ${price_report}
    WHERE category IS NOT NULL AND effective_price_usd IS NOT NULL
),
sorted AS (
    SELECT
        grp,
        list(value ORDER BY value) AS prices,
        count(*) AS n
    FROM priced
    GROUP BY grp
),
quartiles AS (
    SELECT grp, [
        prices[floor(place)::INT]
            + (prices[ceil(place)::INT] - prices[floor(place)::INT]) * (place - floor(place))
        FOR place IN [least(greatest(n * p + 0.5, 1), n) FOR p IN [0.25, 0.5, 0.75]]
    ] AS q
    FROM sorted
)
SELECT priced.*, q[1] AS q1, q[2] AS q2, q[3] AS q3 FROM priced JOIN quartiles USING (grp)
