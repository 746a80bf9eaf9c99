SELECT order_status, count(*) AS row_count
FROM raw_orders
WHERE order_status IS NULL OR order_status NOT IN
    ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')
GROUP BY ALL
