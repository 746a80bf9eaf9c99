SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT person AS customer_unique_id, (DATE '2019-01-01' - max(purchased_at)::DATE)::INTEGER AS recency_days,
        count(*) AS order_count, round(coalesce(sum(amount), 0), 2)::DOUBLE AS spend
    FROM completed_orders LEFT JOIN order_amounts USING (order_id) GROUP BY ALL
)
