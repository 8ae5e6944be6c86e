SELECT gender, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM ${price_report}
GROUP BY gender
