SELECT table_name, natural_id, order_item_id, count(*) AS row_count, count(DISTINCT content) AS version_count,
    count(DISTINCT content) > 1 AS conflicting, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM (
    SELECT 'order_items' AS table_name, order_id AS natural_id, order_item_id, ingest_seq,
        dense_rank() OVER (ORDER BY product_id, price, freight_value) AS content
    FROM staged_items
    UNION ALL
    SELECT 'customers', customer_id, NULL, ingest_seq,
        dense_rank() OVER (ORDER BY customer_unique_id, customer_city, customer_state)
    FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, NULL, ingest_seq,
        dense_rank() OVER (ORDER BY product_category_name, product_weight_g, product_description)
    FROM staged_products
    UNION ALL
    SELECT 'orders', order_id, NULL, ingest_seq, dense_rank() OVER (
        ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    )
    FROM raw_orders
)
GROUP BY ALL HAVING count(*) > 1
