SELECT * FROM staged_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingest_seq) = 1
