-- One box per group of box_values.
SELECT
    grp, count(*) AS value_count, q1, q2, q3,
    least(q1, min(value) FILTER (side IS DISTINCT FROM 'low')) AS lower_whisker,
    greatest(q3, max(value) FILTER (side IS DISTINCT FROM 'high')) AS upper_whisker,
    count(side) AS outlier_count
FROM ${boxed_values}
GROUP BY grp, q1, q2, q3
