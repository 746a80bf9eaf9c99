SELECT weight_category, customer_region, count(*) AS item_count,
    avg(freight_value) FILTER (WHERE freight_value >= 0) AS avg_freight,
    avg(delivery_time_days) FILTER (WHERE delivery_time_days > 0) AS avg_delivery_days
FROM delivered_facts WHERE product_key IS NOT NULL GROUP BY ALL
