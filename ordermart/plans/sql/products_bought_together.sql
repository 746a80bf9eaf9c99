WITH counts AS (SELECT product_id, count(*) AS orders FROM basket_members GROUP BY ALL)
SELECT a AS product_a, b AS product_b, shared AS shared_orders, x.orders AS orders_a, y.orders AS orders_b,
    shared / x.orders AS confidence_a_to_b, shared / y.orders AS confidence_b_to_a,
    shared * (SELECT count(DISTINCT order_id) FROM basket_members) / (x.orders * y.orders) AS lift
FROM copurchases JOIN counts x ON x.product_id = a JOIN counts y ON y.product_id = b
WHERE a < b AND shared >= 3
