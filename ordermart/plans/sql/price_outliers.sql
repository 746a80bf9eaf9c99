WITH priced AS (
    SELECT *, price::VARCHAR::DECIMAL(36, 12) AS exact_price
    FROM staged_items WHERE product_id IS NOT NULL AND price > 0
),
medians AS (
    SELECT product_id, median(exact_price::DECIMAL(37, 13)) AS middle, count(*) AS product_rows FROM priced GROUP BY ALL
)
SELECT ingest_seq, order_id, product_id, price, middle::DOUBLE AS median_price, product_rows,
    CASE WHEN exact_price > middle THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE product_rows >= 5 AND (exact_price > middle * 10 OR exact_price * 10 < middle)
