-- The feed followed by the feed columns of all messages.
SELECT * FROM raw_prices
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, delivered_at) FROM price_updates
