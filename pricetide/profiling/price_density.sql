WITH prices AS (
    SELECT
        price_local AS price,
        count(*) OVER () AS n,
        min(price) OVER () AS lowest,
        max(price) OVER () AS highest,
        stddev_samp(price) OVER () * pow(n, -0.2) AS bandwidth
    FROM ${coerce_numeric}
    WHERE price_local IS NOT NULL
),
kernels AS (
    SELECT *, lowest + point_index * (highest - lowest) / 199 AS price_point
    FROM (SELECT *, unnest(range(200))::INT AS point_index FROM prices WHERE lowest < highest)
),
curve AS (
    SELECT
        point_index, price_point,
        sum(exp(-pow((price_point - price) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi())))
            AS height
    FROM kernels
    GROUP BY ALL
)
SELECT point_index, price_point, if(height < 1e-100, 0, height) AS density FROM curve
