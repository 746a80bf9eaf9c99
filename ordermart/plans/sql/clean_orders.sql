SELECT ingest_seq, order_id, customer_id, order_status, purchased_at AS order_purchase_timestamp,
    approved_at AS order_approved_at, shipped_at AS order_delivered_carrier_date,
    delivered_at AS order_delivered_customer_date, promised_at AS order_estimated_delivery_date,
    year(purchased_at)::INTEGER AS order_year, month(purchased_at)::INTEGER AS order_month,
    day(purchased_at)::INTEGER AS order_day, hour(purchased_at)::INTEGER AS order_hour, delivery_time_days
FROM cleaned_orders
