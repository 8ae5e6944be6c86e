-- The rows of box_values (grp, value, and the group's q1, q2, q3), with the side they lie out on.
SELECT
    *,
    CASE
        WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 * (q3 - q1) THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 * (q3 - q1) THEN 'high'
    END AS side
FROM box_values
