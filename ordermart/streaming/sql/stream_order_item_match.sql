SELECT i.ingest_seq AS item_seq, o.ingest_seq AS order_seq, order_id, order_item_id, product_id, customer_id,
    order_status, purchased_at AS purchase_time, total_amount
FROM cleaned_items i JOIN cleaned_orders o USING (order_id)
