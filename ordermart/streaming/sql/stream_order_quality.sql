SELECT date_trunc('month', moment)::DATE AS purchase_month, count(*) AS order_rows,
    count(*) - count(order_id) AS null_order_ids, count(*) - count(customer_id) AS null_customer_ids,
    count(*) FILTER (WHERE bad_status) AS invalid_statuses, count(*) FILTER (WHERE implausible) AS out_of_range,
    count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR bad_status OR implausible OR moment IS NULL)
        AS failed_rows
FROM (
    SELECT *, moment NOT BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '2019-01-01' AS implausible,
        coalesce(order_status, '') NOT IN
            ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')
            AS bad_status
    FROM raw_orders LEFT JOIN real_times ON text = order_purchase_timestamp
)
GROUP BY ALL
