WITH calendar AS
    (SELECT day::DATE AS day FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days(day)),
daily AS (
    SELECT customer_region, purchased_at::DATE AS day, count(*) AS items, round(sum(amount), 2) AS earned
    FROM delivered_facts WHERE year(purchased_at) BETWEEN 2016 AND 2018 GROUP BY ALL
)
SELECT customer_region, day AS purchase_date, coalesce(items, 0) AS item_count, coalesce(earned, 0)::DOUBLE AS revenue,
    avg(coalesce(earned, 0)) OVER (PARTITION BY customer_region ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
    avg(coalesce(earned, 0)) OVER (PARTITION BY customer_region ORDER BY day ROWS 27 PRECEDING) AS avg_28_days
FROM (SELECT * FROM (SELECT DISTINCT customer_region FROM daily), calendar)
LEFT JOIN daily USING (customer_region, day)
