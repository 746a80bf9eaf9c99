SELECT *, rows_before - rows_after AS rows_removed
FROM (VALUES
    ('dim_customer', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM customer_dimension)),
    ('dim_product', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM product_dimension)),
    ('dim_location', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM location_dimension))
) AS counts(table_name, rows_before, rows_after)
