SELECT order_id, customer_id, order_status, purchased_at AS order_purchase_timestamp,
    delivered_at AS order_delivered_customer_date, delivery_time_days, updated_at, change_type
FROM (
    SELECT *, 'kept' AS change_type FROM first_orders ANTI JOIN latest_updates USING (order_id)
    UNION ALL SELECT *, 'updated' FROM latest_updates SEMI JOIN first_orders USING (order_id)
    UNION ALL SELECT *, 'inserted' FROM latest_updates ANTI JOIN first_orders USING (order_id)
)
