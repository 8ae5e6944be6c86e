WITH raw_prices AS (SELECT * FROM price_updates)
SELECT gender_segment, row_count FROM ${unaccepted_gender_labels}
