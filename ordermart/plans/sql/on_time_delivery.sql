SELECT customer_state, year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
    count(*) AS order_count, count(*) FILTER (WHERE days_late > 0) AS late_orders,
    count(*) FILTER (WHERE days_late > 0) / count(*) AS late_share,
    avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late
FROM (SELECT *, delivered_at::DATE - promised_at::DATE AS days_late FROM placed_orders)
WHERE is_delivered AND purchased_at IS NOT NULL AND days_late IS NOT NULL
GROUP BY ALL
