SELECT i.ingest_seq AS item_seq, i.order_id, order_item_id, o.customer_id, product_id, order_status,
    purchased_at AS full_date, delivery_time_days, total_amount, update_id IS NOT NULL AS refreshed
FROM cleaned_items i
LEFT JOIN updated_orders o ON o.order_id IS NOT DISTINCT FROM i.order_id
LEFT JOIN raw_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
