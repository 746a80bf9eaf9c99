WITH RECURSIVE nodes AS (
    SELECT a AS product_id, count(*) AS neighbour_count, sum(shared) AS strength, count(*) OVER () AS products
    FROM copurchases GROUP BY a
),
scores(step, product_id, score) AS (
    SELECT 0, product_id, 1 / products FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15::DOUBLE / products + 0.85 * sum(score * shared / strength)
    FROM scores JOIN nodes USING (product_id) JOIN copurchases ON a = product_id
    WHERE step < 10 GROUP BY step, b, products
)
SELECT product_id, neighbour_count, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
