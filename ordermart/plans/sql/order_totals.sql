SELECT order_id, customer_id, purchased_at AS purchase_time, count(i.ingest_seq) AS item_count,
    count(DISTINCT product_id) AS product_count,
    round(coalesce(sum(price::VARCHAR::DECIMAL(36, 12)), 0), 2)::DOUBLE AS price_total,
    round(coalesce(sum(freight_value::VARCHAR::DECIMAL(36, 12)), 0), 2)::DOUBLE AS freight_total,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_amount
FROM first_orders
LEFT JOIN (
    SELECT * FROM cleaned_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingest_seq) = 1
) i USING (order_id)
GROUP BY ALL
