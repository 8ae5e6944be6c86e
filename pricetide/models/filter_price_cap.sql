SELECT * EXCLUDE (typed_date, typed_price, typed_sale_price, verdict)
FROM ${screened_feed}
WHERE verdict = 'clean'
