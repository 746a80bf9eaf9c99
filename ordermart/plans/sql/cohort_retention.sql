WITH dated AS (
    SELECT person, purchased_at, date_trunc('month', min(purchased_at) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM completed_orders
),
cohorts AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at::DATE)::INTEGER AS months_since, cohort_size,
    count(DISTINCT person) AS active_persons, count(*) AS order_count, count(DISTINCT person) / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
