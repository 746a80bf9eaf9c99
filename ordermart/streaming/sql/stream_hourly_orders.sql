SELECT date_trunc('hour', purchased_at) AS hour_start, coalesce(c.customer_region, 'Other') AS customer_region,
    count(DISTINCT order_id) AS order_count
FROM cleaned_orders LEFT JOIN customer_dimension c USING (customer_id)
WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY ALL
