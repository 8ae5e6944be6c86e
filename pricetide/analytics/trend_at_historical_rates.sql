WITH quotes AS (
    SELECT
        upper(trim(currency_code, ' ')) AS code,
        make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on,
        units_per_usd,
        row_number() OVER (ORDER BY fetched_at, fetch_id, units_per_usd) AS recency
    FROM ${parse_fx_payloads}
    WHERE units_per_usd > 0
),
priced AS (
    SELECT snapshot_date, upper(trim(currency, ' ')) AS own_code, effective_price_local AS price
    FROM ${dedup_observations}
    WHERE snapshot_date IS NOT NULL AND effective_price_local IS NOT NULL
),
quoted AS (
    SELECT
        *,
        if(own_code = 'USD', 1, (
            SELECT arg_max(units_per_usd, recency) FROM quotes
            WHERE code = own_code AND fetched_on <= snapshot_date
        )) AS quote_then,
        if(own_code = 'USD', 1, (
            SELECT arg_max(units_per_usd, recency) FROM quotes WHERE code = own_code
        )) AS quote_now
    FROM priced
)
SELECT
    snapshot_date,
    count(*) AS row_count,
    count(quote_then) AS converted_rows,
    avg(price / quote_then) AS avg_historical_usd,
    avg(price / quote_now) FILTER (quote_then IS NOT NULL) AS avg_current_usd
FROM quoted
GROUP BY snapshot_date
