SELECT table_name, row_count, 0::BIGINT AS broken_keys, 0::BIGINT AS broken_links, overlong_rows,
    CASE WHEN table_name = 'fact_sales' THEN (
        SELECT 4 * count(*) - count(customer_key) - count(product_key) - count(date_key) - count(location_key)
        FROM facts
    ) ELSE 0 END AS null_links
FROM star_sizes
