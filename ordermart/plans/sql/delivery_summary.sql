SELECT count(*) AS order_rows, count(delivery_time_days) AS orders_with_delivery,
    avg(delivery_time_days) AS avg_delivery_days
FROM cleaned_orders
