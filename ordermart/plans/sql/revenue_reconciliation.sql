SELECT stage, count(item_seq) AS row_count, count(item_seq) - count(amount) AS null_amounts,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM unnest([
    'items', 'with_orders', 'facts', 'delivered', 'delivered_with_date', 'delivered_with_product',
    'delivered_with_location'
]) AS stages(stage)
LEFT JOIN (
    SELECT 'items' AS stage, ingest_seq AS item_seq, amount FROM cleaned_items
    UNION ALL SELECT 'with_orders', i.ingest_seq, amount
    FROM cleaned_items i LEFT JOIN raw_orders o ON o.order_id IS NOT DISTINCT FROM i.order_id
    UNION ALL SELECT 'facts', item_seq, amount FROM facts
    UNION ALL SELECT 'delivered', item_seq, amount FROM delivered_facts
    UNION ALL SELECT 'delivered_with_date', item_seq, amount FROM delivered_facts WHERE date_key IS NOT NULL
    UNION ALL SELECT 'delivered_with_product', item_seq, amount FROM delivered_facts WHERE product_key IS NOT NULL
    UNION ALL SELECT 'delivered_with_location', item_seq, amount FROM delivered_facts WHERE location_key IS NOT NULL
) USING (stage)
GROUP BY ALL
