SELECT * FROM ${price_report}
