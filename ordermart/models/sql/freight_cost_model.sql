SELECT customer_region, count(*) AS item_count,
    CASE WHEN count(DISTINCT kg) > 1 THEN regr_intercept(freight_value, kg) END AS base_freight,
    CASE WHEN count(DISTINCT kg) > 1 THEN regr_slope(freight_value, kg) END AS freight_per_kg,
    CASE WHEN count(DISTINCT kg) > 1 AND count(DISTINCT freight_value) > 1 THEN regr_r2(freight_value, kg) END
        AS r_squared
FROM staged_items
JOIN placed_orders USING (order_id)
JOIN (
    SELECT product_id, product_weight_g / 1000 AS kg FROM staged_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) = 1
) USING (product_id)
WHERE freight_value > 0 AND kg > 0 AND has_customer
GROUP BY ALL
