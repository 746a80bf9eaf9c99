SELECT customer_region, stage, count(*) AS order_count, avg(seconds / 3600) AS avg_hours,
    quantile_cont(seconds / 3600, 0.5) AS p50_hours, quantile_cont(seconds / 3600, 0.95) AS p95_hours
FROM (
    SELECT customer_region, date_diff('second', purchased_at, approved_at) AS approval,
        date_diff('second', approved_at, shipped_at) AS handling,
        date_diff('second', shipped_at, delivered_at) AS transit,
        date_diff('second', purchased_at, delivered_at) AS total
    FROM placed_orders
) UNPIVOT (seconds FOR stage IN (approval, handling, transit, total))
WHERE seconds >= 0 GROUP BY ALL
