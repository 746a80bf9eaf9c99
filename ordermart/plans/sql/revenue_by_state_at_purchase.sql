SELECT state AS customer_state, count(*) AS order_count, count(update_id) AS orders_from_updates,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM (
    SELECT order_id, u.update_id,
        CASE WHEN u.update_id IS NULL THEN o.customer_state ELSE upper(u.customer_state) END AS state
    FROM placed_orders o
    LEFT JOIN customer_updates u ON u.customer_id = o.customer_id AND u.updated_at <= o.purchased_at
    WHERE is_delivered AND purchased_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY u.updated_at DESC, u.update_id DESC) = 1
)
LEFT JOIN order_amounts USING (order_id)
GROUP BY ALL
