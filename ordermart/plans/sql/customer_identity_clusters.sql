WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY customer_unique_id) AS hub
    FROM raw_customers WHERE customer_id IS NOT NULL AND customer_unique_id <> repeat('0', 32)
),
neighbours AS (SELECT customer_id AS a, hub AS b FROM links UNION SELECT hub, customer_id FROM links),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
