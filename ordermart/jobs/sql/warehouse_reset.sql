SELECT table_name, rows_loaded,
    CASE WHEN table_name IN ('dim_product', 'fact_sales') THEN 0 ELSE rows_loaded END AS rows_after_truncate,
    0::BIGINT AS rows_after_reset, column_count, key_column
FROM (VALUES
    ('dim_customer', (SELECT count(*) FROM customer_dimension), 5, 'customer_key'),
    ('dim_product', (SELECT count(*) FROM product_dimension), 5, 'product_key'),
    ('dim_date', (SELECT count(*) FROM date_dimension), 7, 'date_key'),
    ('dim_location', (SELECT count(*) FROM location_dimension), 4, 'location_key'),
    ('fact_sales', (SELECT count(*) FROM facts), 12, 'sales_key')
) AS tables(table_name, rows_loaded, column_count, key_column)
