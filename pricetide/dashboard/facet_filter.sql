SELECT *
FROM ${price_report}
WHERE (category IN ('FOOTWEAR', 'APPAREL') OR category IS NULL)
    AND gender IN ('WOMEN', 'UNISEX', 'KIDS')
