WITH responses AS (
    SELECT fetch_id, fetched_at, if(json_valid(payload), payload, NULL) -> '$.rates' AS rates
    FROM fx_payloads
),
members AS (
    SELECT DISTINCT ON (fetch_id, member.key) fetch_id, fetched_at, member.*
    FROM responses, json_each(rates) AS member
    WHERE json_type(rates) = 'OBJECT'
    ORDER BY member.id DESC
)
SELECT fetch_id, fetched_at, key AS currency_code, value::DOUBLE AS units_per_usd
FROM members
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
