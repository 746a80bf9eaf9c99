SELECT key_column, fact_rows, fact_rows - matched_rows AS unmatched, fact_rows = matched_rows AS passed
FROM (
    SELECT count(*) AS fact_rows, count(customer_key) AS customer_key, count(product_key) AS product_key,
        count(date_key) AS date_key, count(location_key) AS location_key
    FROM facts
) UNPIVOT (matched_rows FOR key_column IN (customer_key, product_key, date_key, location_key))
