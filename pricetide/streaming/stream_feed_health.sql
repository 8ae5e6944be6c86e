WITH raw_prices AS (
    SELECT *, make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date FROM price_updates
)
SELECT
    to_timestamp(floor(epoch(delivered_at) / 3600) * 3600) AS hour_start,
    record_source,
    count(*) AS received_rows,
    count(DISTINCT update_id) AS message_count,
    count(DISTINCT update_id) FILTER (verdict = 'malformed') AS malformed_messages,
    count(DISTINCT update_id) FILTER (verdict <> 'malformed' AND delivery_date - typed_date > 7)
        AS stale_messages
FROM ${screened_feed}
GROUP BY ALL
