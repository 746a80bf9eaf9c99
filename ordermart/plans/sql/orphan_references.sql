SELECT problem, natural_id, count(*) AS row_count, min(ingest_seq) AS first_seq
FROM (
    SELECT 'item_without_order' AS problem, order_id AS natural_id, ingest_seq
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'item_without_product', product_id, ingest_seq
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'order_without_customer', customer_id, ingest_seq
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'order_without_items', order_id, ingest_seq
    FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
)
WHERE natural_id IS NOT NULL GROUP BY ALL
