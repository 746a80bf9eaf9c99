SELECT item_seq, order_id, order_item_id, customer_key, product_key, date_key, location_key,
    price, freight_value, total_amount, order_status, delivery_time_days
FROM facts
