SELECT table_name, column_name, label, count(*) AS row_count
FROM (
    SELECT 'clean_customers' AS table_name, 'customer_region' AS column_name, customer_region AS label
    FROM cleaned_customers
    UNION ALL SELECT 'clean_products', 'weight_category', weight_category FROM cleaned_products
    UNION ALL SELECT 'clean_orders', 'order_status', order_status FROM cleaned_orders
    UNION ALL SELECT 'clean_order_items', 'price_category', price_category FROM cleaned_items
)
WHERE label IS NOT NULL GROUP BY ALL
