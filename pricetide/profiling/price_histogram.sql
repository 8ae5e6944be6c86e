WITH prices AS (SELECT price_local AS price FROM ${coerce_numeric} WHERE price_local IS NOT NULL),
shape AS (
    SELECT
        count(*) AS n,
        min(price) AS lowest,
        max(price) - min(price) AS span,
        quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS box,
        greatest(log2(n) + 1, least(2 * sqrt(n), span * cbrt(n) / nullif(2 * box, 0))) AS wanted,
        if(span = 0, 1, ceil(wanted))::INT AS bins
    FROM prices
    HAVING n > 0
),
binned AS (
    SELECT
        least(floor((price - lowest) / nullif(span / bins, 0)), bins - 1)::INT AS bin_index,
        price
    FROM prices, shape
)
SELECT
    bin_index,
    lowest + bin_index * span / bins AS bin_start,
    lowest + (bin_index + 1) * span / bins AS bin_end,
    count(price) AS value_count
FROM (SELECT *, unnest(range(bins))::INT AS bin_index FROM shape)
LEFT JOIN binned USING (bin_index)
GROUP BY ALL
