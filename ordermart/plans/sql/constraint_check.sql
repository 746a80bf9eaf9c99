SELECT *, violations = 0 AS passed
FROM (
    SELECT 'raw_order_items' AS table_name, 'primary_key' AS constraint_type, 'order_id+order_item_id' AS column_name,
        count(*) - count(DISTINCT (order_id, order_item_id))
            FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) AS violations
    FROM raw_order_items
    UNION ALL SELECT 'raw_customers', 'primary_key', 'customer_id', count(*) - count(DISTINCT customer_id)
    FROM raw_customers
    UNION ALL SELECT 'raw_products', 'primary_key', 'product_id', count(*) - count(DISTINCT product_id)
    FROM raw_products
    UNION ALL SELECT 'raw_orders', 'primary_key', 'order_id', count(*) - count(DISTINCT order_id)
    FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'foreign_key', 'customer_id', count(customer_id)
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'foreign_key', 'order_id', count(order_id)
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'foreign_key', 'product_id', count(product_id)
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_customers', 'max_length', 'customer_id', count(*)
    FROM raw_customers WHERE length(customer_id) > 255
    UNION ALL SELECT 'raw_customers', 'max_length', 'customer_city', count(*)
    FROM raw_customers WHERE length(customer_city) > 255
    UNION ALL SELECT 'raw_customers', 'max_length', 'customer_state', count(*)
    FROM raw_customers WHERE length(customer_state) > 10
    UNION ALL SELECT 'customer_updates', 'max_length', 'customer_id', count(*)
    FROM customer_updates WHERE length(customer_id) > 255
    UNION ALL SELECT 'customer_updates', 'max_length', 'customer_city', count(*)
    FROM customer_updates WHERE length(customer_city) > 255
    UNION ALL SELECT 'customer_updates', 'max_length', 'customer_state', count(*)
    FROM customer_updates WHERE length(customer_state) > 10
    UNION ALL SELECT 'raw_products', 'max_length', 'product_id', count(*)
    FROM raw_products WHERE length(product_id) > 255
    UNION ALL SELECT 'raw_products', 'max_length', 'product_category_name', count(*)
    FROM raw_products WHERE length(product_category_name) > 255
    UNION ALL SELECT 'raw_orders', 'max_length', 'order_status', count(*)
    FROM raw_orders WHERE length(order_status) > 50
    UNION ALL SELECT 'raw_order_items', 'max_length', 'order_id', count(*)
    FROM raw_order_items WHERE length(order_id) > 255
)
