SELECT DISTINCT
    update_id,
    delivered_at,
    make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date,
    * EXCLUDE (update_id, delivered_at)
FROM price_updates
