WITH entries AS (
    SELECT customer_id, customer_city, customer_state, NULL::TIMESTAMP AS valid_from FROM customer_dimension
    UNION ALL
    SELECT customer_id, title, upper(customer_state), updated_at
    FROM customer_updates LEFT JOIN titles ON text = customer_city
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT * FROM entries WHERE customer_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR customer_city IS DISTINCT FROM lag(customer_city) OVER in_time
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER in_time
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version_no, customer_city, customer_state, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
