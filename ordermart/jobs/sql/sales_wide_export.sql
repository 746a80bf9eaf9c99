SELECT order_id, order_item_id, order_status, purchased_at AS full_date, year(purchased_at)::INTEGER AS year,
    month(purchased_at)::INTEGER AS month, customer_id, customer_city, customer_state, customer_region,
    product_id, product_category_name, price, freight_value, total_amount
FROM facts
