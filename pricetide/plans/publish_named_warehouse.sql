SELECT 1 AS edition, * FROM ${named_relations}
UNION ALL (
    WITH extended AS ${extended_feed}, raw_prices AS (SELECT * FROM extended)
    SELECT 2, * FROM ${named_relations}
)
