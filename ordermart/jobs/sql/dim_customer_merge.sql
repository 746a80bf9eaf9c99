WITH accepted AS (
    SELECT customer_id, title AS customer_city, upper(u.customer_state) AS customer_state,
        coalesce(region_name, 'Other') AS customer_region,
        min(update_id) OVER (PARTITION BY customer_id) AS first_update
    FROM customer_updates u
    LEFT JOIN titles ON text = u.customer_city
    LEFT JOIN state_regions ON state_code = upper(u.customer_state)
    WHERE length(customer_id) <= 255 AND coalesce(length(u.customer_city), 0) <= 255
        AND coalesce(length(u.customer_state), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT customer_key, customer_id, customer_city, customer_state, customer_region, 'kept' AS change_type
FROM customer_dimension ANTI JOIN accepted USING (customer_id)
UNION ALL
SELECT customer_key, accepted.* EXCLUDE (first_update), 'updated'
FROM accepted JOIN customer_dimension USING (customer_id)
UNION ALL
SELECT (SELECT count(*) FROM customer_dimension) + row_number() OVER (ORDER BY first_update),
    * EXCLUDE (first_update), 'inserted'
FROM accepted ANTI JOIN customer_dimension USING (customer_id)
