SELECT customer_key, customer_id, customer_city, customer_state, customer_region FROM customer_dimension
