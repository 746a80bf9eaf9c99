SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
    monthname(purchased_at) AS month_name,
    round(sum(amount), 2)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
    sign(sum(amount)) * (floor(abs(sum(amount)) * 1000)::HUGEINT // count(amount) + 5) // 10 / 100
        AS avg_order_value,
    count(*) AS total_items_sold
FROM (
    SELECT i.order_id, i.price::VARCHAR::DECIMAL(36, 12) + i.freight_value::VARCHAR::DECIMAL(36, 12) AS amount,
        o.order_purchase_timestamp AS text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS purchased_at
    FROM staged_records i
    JOIN staged_records o ON o.table_name = 'stg_orders' AND o.order_id IS NOT DISTINCT FROM i.order_id
    LEFT JOIN staged_records c ON c.table_name = 'stg_customers' AND c.customer_id IS NOT DISTINCT FROM o.customer_id
    WHERE i.table_name = 'stg_order_items' AND lower(o.order_status) = 'delivered'
)
WHERE strftime(purchased_at, '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19 AND year(purchased_at) > 0
GROUP BY ALL ORDER BY year, month
