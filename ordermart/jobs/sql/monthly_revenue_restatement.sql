SELECT year, month, earned_before::DOUBLE AS revenue_before, earned_after::DOUBLE AS revenue_after,
    (earned_after - earned_before)::DOUBLE AS revenue_change, orders_before, orders_after, items_before, items_after
FROM (
    SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
        round(coalesce(sum(amount) FILTER (WHERE NOT restated), 0), 2) AS earned_before,
        round(coalesce(sum(amount) FILTER (WHERE restated), 0), 2) AS earned_after,
        count(DISTINCT i.order_id) FILTER (WHERE NOT restated) AS orders_before,
        count(DISTINCT i.order_id) FILTER (WHERE restated) AS orders_after,
        count(*) FILTER (WHERE NOT restated) AS items_before, count(*) FILTER (WHERE restated) AS items_after
    FROM cleaned_items i
    JOIN (SELECT *, false AS restated FROM cleaned_orders UNION ALL SELECT *, true FROM updated_orders) o
        ON o.order_id IS NOT DISTINCT FROM i.order_id
    LEFT JOIN raw_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
    WHERE is_delivered AND purchased_at IS NOT NULL
    GROUP BY ALL
)
