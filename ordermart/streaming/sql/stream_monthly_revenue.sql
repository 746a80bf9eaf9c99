SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
    monthname(purchased_at) AS month_name,
    round(sum(amount), 2)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
    sign(sum(amount)) * (floor(abs(sum(amount)) * 1000)::HUGEINT // count(amount) + 5) // 10 / 100
        AS avg_order_value,
    count(*) AS total_items_sold
FROM delivered_facts WHERE purchased_at IS NOT NULL
GROUP BY ALL
