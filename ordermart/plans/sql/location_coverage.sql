SELECT customer_region, count(*) AS location_count, count(DISTINCT customer_state) AS state_count,
    (SELECT count(DISTINCT customer_state) FROM location_dimension) AS total_states
FROM location_dimension GROUP BY customer_region
