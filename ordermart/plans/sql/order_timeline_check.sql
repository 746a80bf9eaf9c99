SELECT ingest_seq, order_id, verdict[1] AS problem, verdict[3] AS gap_seconds
FROM (
    SELECT ingest_seq, order_id, unnest([
        ('approval_before_purchase', approved_at < purchased_at, date_diff('second', approved_at, purchased_at)),
        ('carrier_before_approval', shipped_at < approved_at, date_diff('second', shipped_at, approved_at)),
        ('delivery_before_carrier', delivered_at < shipped_at, date_diff('second', delivered_at, shipped_at)),
        ('delivery_before_purchase', delivered_at < purchased_at, date_diff('second', delivered_at, purchased_at)),
        ('delivered_without_time', is_delivered AND delivered_at IS NULL, NULL),
        ('time_without_delivered', is_delivered IS NOT TRUE AND delivered_at IS NOT NULL, NULL)
    ]) AS verdict
    FROM cleaned_orders
)
WHERE verdict[2]
