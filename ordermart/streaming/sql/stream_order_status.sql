SELECT order_id, latest.order_status AS current_status, latest.update_id AS last_update_id,
    min(u.updated_at) AS first_updated_at, max(u.updated_at) AS last_updated_at,
    count(DISTINCT u.update_id) AS update_count, min(u.updated_at) FILTER (WHERE u.is_delivered) AS first_delivered_at
FROM cleaned_updates u JOIN latest_updates latest USING (order_id)
GROUP BY ALL
